"""Declared schemas are enforced when the source tables are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shrinklens.sources import LazySources, SchemaMismatchError, read_table
from shrinklens.streaming.ledger_stream import ingest_ledger


def test_reads_declared_columns_in_order(spark, sf001):
    df = read_table(spark, sf001, "stock_moves")
    assert df.columns == [
        "move_id", "store_id", "product_id", "occurred_at", "move_type", "document",
        "loss_reason", "quantity", "unit_cost", "loaded_at",
    ]
    assert dict(df.dtypes)["occurred_at"] == "timestamp_ntz"


def test_missing_column_fails_naming_it(spark, sf001, workdir):
    read_table(spark, sf001, "zones").drop("description").write.parquet(f"{workdir}/zones.parquet")
    with pytest.raises(SchemaMismatchError, match="description"):
        read_table(spark, workdir, "zones")


def test_mistyped_column_fails_naming_it(spark, sf001, workdir):
    zones = read_table(spark, sf001, "zones").withColumn("zone_id", F.col("zone_id").cast("int"))
    zones.write.parquet(f"{workdir}/zones.parquet")
    with pytest.raises(SchemaMismatchError, match="zone_id"):
        read_table(spark, workdir, "zones")


@pytest.mark.parametrize(
    ("column", "change"),
    [("description", lambda df: df.drop("description")), ("zone_id", lambda df: df.withColumn("zone_id", F.col("zone_id").cast("int")))],
)
def test_a_bad_file_that_lands_later_fails_naming_the_column(spark, sf001, workdir, column, change):
    zones = read_table(spark, sf001, "zones")
    zones.write.parquet(f"{workdir}/zones.parquet")
    assert read_table(spark, workdir, "zones").count() == zones.count()
    change(zones).write.mode("append").parquet(f"{workdir}/zones.parquet")
    with pytest.raises(SchemaMismatchError, match=column):
        read_table(spark, workdir, "zones")


def test_a_stream_refuses_a_bad_file(spark, sf001, workdir):
    moves = read_table(spark, sf001, "stock_moves").limit(5)
    moves.write.parquet(f"{workdir}/landing/1")
    moves.drop("loss_reason").write.parquet(f"{workdir}/landing/2")
    with pytest.raises(SchemaMismatchError, match="loss_reason"):
        ingest_ledger(spark, f"{workdir}/landing", f"{workdir}/ledger", f"{workdir}/checkpoint")


def test_sources_may_be_catalog_tables(spark, sf001):
    zones = read_table(spark, sf001, "zones")
    zones.withColumn("extra", F.lit(1)).createOrReplaceTempView("picking_zones")
    zones.drop("description").createOrReplaceTempView("short_zones")
    found = LazySources(spark, sf001, {"zones": "picking_zones"})
    assert found.zones.columns == zones.columns and found.zones.count() == zones.count()
    assert found.products.count() > 0
    with pytest.raises(SchemaMismatchError, match="description"):
        LazySources(spark, sf001, {"zones": "short_zones"}).zones
