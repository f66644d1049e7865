"""The mart checks report exactly what was broken."""

from __future__ import annotations

import builders as b
from pyspark.sql import functions as F

from shrinklens.operators import checks
from shrinklens.plans.run import ShrinkageRun


def changed(df, column, value, where):
    return df.withColumn(column, F.when(F.expr(where), F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))


def test_store_mart_comparison_lists_each_difference(spark):
    mart = ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF).store_mart_full.checkpoint()
    stores = mart.select("store_id")
    assert checks.compare_store_marts(mart, mart, stores).count() == 0
    left = changed(changed(mart, "daily_loss_cur", 0.0001, "store_id = 1"), "city", "Elsewhere", "store_id = 1")
    right = changed(mart, "daily_loss_cur", 0.0002, "store_id = 1").where("store_id != 2")
    found = {tuple(r) for r in checks.compare_store_marts(left, right, stores).collect()}
    city = mart.where("store_id = 1").first().city
    expected = {(1, "daily_loss_cur", "0.0001", "0.0002"), (2, "*", "present", None)}
    assert found == expected | ({(1, "city", "Elsewhere", city)} if city else set())


def test_consistency_check_names_the_measure_that_is_off(spark):
    run = ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF)
    store_mart, product_mart = run.store_mart_full.checkpoint(), run.product_mart
    assert checks.mart_consistency_check(store_mart, product_mart).count() == 0
    off = changed(store_mart, "loss_cur", 12345, "store_id = 1")
    found = checks.mart_consistency_check(off, product_mart).collect()
    assert [(r.store_id, r.measure, r.store_value) for r in found] == [(1, "loss_cur", "12345.0000")]
