"""Marts and roll-ups published in the catalog, and change sets between two versions of a table."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import builders as b
from shrinklens.plans.catalog import TABLES, VIEWS, publish_catalog, relation_counts
from shrinklens.plans.merge import apply_changes, changes_by_key
from shrinklens.plans.run import ShrinkageRun
from shrinklens.sources import SCHEMAS, SchemaMismatchError
from shrinklens.sources.readers import check_files


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def schemas(spark, workdir):
    """The hand-worked case as catalog tables, and an empty schema for the results."""
    source, target = f"given_{uuid.uuid4().hex[:8]}", f"made_{uuid.uuid4().hex[:8]}"
    for schema in (source, target):
        spark.sql(f"create schema {schema} location '{workdir}/{schema}'")
    golden = b.golden(spark)
    for name in SCHEMAS:
        getattr(golden, name).write.saveAsTable(f"{source}.{name}", format="parquet")
    return source, target


def test_another_session_reads_all_relations(spark, schemas):
    source, target = schemas
    assert publish_catalog(spark, source, target, b.GOLDEN_AS_OF) == TABLES + VIEWS
    run = ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF)
    other = spark.newSession()
    for name in TABLES + VIEWS:
        published, expected = other.table(f"{target}.{name}"), getattr(run, name)
        assert published.dtypes == expected.dtypes
        assert rows(published) == rows(expected), name
    before = rows(relation_counts(other, target))
    publish_catalog(spark, source, target, b.GOLDEN_AS_OF)
    assert rows(relation_counts(other, target)) == before


def test_later_rows_show_in_views_and_failed_runs_change_nothing(spark, schemas):
    source, target = schemas
    publish_catalog(spark, source, target, b.GOLDEN_AS_OF)
    mart = rows(spark.table(f"{target}.store_mart"))
    late = spark.createDataFrame([b.sale(99, 1, 10, "2024-05-02 12:00:00", 1000)], SCHEMAS["sales_ledger"])
    before = spark.table(f"{target}.sales_by_store").where("store_id = 1").first().sales_cur
    late.write.insertInto(f"{source}.sales_ledger")
    assert spark.table(f"{target}.sales_by_store").where("store_id = 1").first().sales_cur == before + 1000
    assert rows(spark.table(f"{target}.store_mart")) == mart
    spark.sql(f"drop table {source}.zones")
    with pytest.raises(AnalysisException):
        publish_catalog(spark, source, target, b.GOLDEN_AS_OF)
    spark.sql(f"create table {source}.zones (zone_id bigint) using parquet")
    with pytest.raises(SchemaMismatchError, match="description"):
        publish_catalog(spark, source, target, b.GOLDEN_AS_OF)
    assert rows(spark.table(f"{target}.store_mart")) == mart


def test_changes_turn_one_version_into_the_other(spark):
    columns = "store_id bigint, product_id bigint, loss decimal(10,2), sales bigint"
    before = spark.createDataFrame([(1, 1, None, 5), (1, 2, None, 0), (1, 2, None, 0), (1, 3, None, None), (2, 1, None, 1)], columns)
    after = spark.createDataFrame([(1, 1, None, 5), (1, 2, None, None), (1, 3, None, None), (3, 1, None, None), (3, 1, None, None)], columns)
    keys = ["store_id", "product_id"]
    changes = changes_by_key(before, after, keys)
    assert rows(changes) == sorted([(1, 2, "update", None, None), (2, 1, "delete", None, None), (3, 1, "insert", None, None)], key=repr)
    assert rows(apply_changes(before, changes, keys)) == rows(after.distinct())
    assert changes_by_key(after, after, keys).count() == 0


def test_tasks_that_compare_two_versions_stay_small(spark):
    after = spark.range(4_000_000).selectExpr("id as store_id", "0 as loss")
    tasks = changes_by_key(after.limit(0), after, ["store_id"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 4_000_000 and max(n for _, n in tasks) < 60_000


def test_a_file_that_cannot_be_checked_fails_the_read(spark):
    with pytest.raises(SchemaMismatchError, match="odd://store/zones.parquet"):
        check_files(spark, ["odd://store/zones.parquet"], SCHEMAS["zones"], "zones")
