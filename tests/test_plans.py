"""Physical plans: bounds reach the scan, no Python UDF or Cartesian product, sized joins."""

from __future__ import annotations

from shrinklens import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_bound_is_pushed_to_the_ledger_scans(spark, sf001):
    # A run date of its own, so no plan cached by another test is reused here.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(jobs.loss_base(spark, sf001, as_of="2024-12-31"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in text.splitlines() if "stock_moves" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(occurred_at,2022-12-31T00:00)" in line for line in scans)


def test_marts_stay_in_the_jvm(spark, sf001):
    for df in (jobs.store_mart(spark, sf001), jobs.product_mart(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_calendar_is_broadcast_to_the_ledgers(spark, sf001):
    text = plan(jobs.loss_base(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = plan(jobs.sales_base(spark, sf001))
    scan = [line for line in text.splitlines() if "sales_ledger" in line and "ReadSchema" in line]
    assert scan and "loaded_at" not in scan[0] and "quantity" not in scan[0]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = jobs.top_loss_products_per_store(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_ledgers_are_partially_aggregated_before_any_shuffle(spark, sf001):
    # A store holding a third of all rows must reach the shuffle as one partial row per task.
    text = plan(jobs.sales_base(spark, sf001))
    lines = text.splitlines()
    scan = max(i for i, line in enumerate(lines) if "sales_ledger" in line and "FileScan" in line)
    partial = max(i for i, line in enumerate(lines) if "partial_sum" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and i > partial]
    assert partial < scan and not any(partial < i < scan for i in exchanges)


def test_hot_store_is_spread_across_tasks(spark):
    from pyspark.sql import functions as F

    from shrinklens.operators import periods
    # Made-up ledger rows: store 1 holds a third of them.
    n = 30_000
    sales = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("store_id"),
        (F.col("id") % 997).alias("product_id"),
        F.lit("2024-06-01 10:00:00").cast("timestamp_ntz").alias("occurred_at"),
        F.lit(1.0).cast("decimal(18,2)").alias("amount"),
    )
    calendar = spark.range(1, 60).select(
        F.col("id").alias("store_id"),
        F.lit("2024-07-01").cast("date").alias("d1"),
        F.lit("2024-05-01").cast("date").alias("d2"),
        F.lit(None).cast("date").alias("d3"),
    )
    eligible = spark.range(997).select(F.col("id").alias("product_id"))
    base = periods.sales_base(sales, F.broadcast(calendar), eligible, since=None)
    # Keep the shuffle's own partitions (adaptive execution would merge this small result).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot = base.where("store_id = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # The hot store's rows are keyed by (store, product) and land in many tasks, not one.
    assert hot > 1


def test_product_losses_shuffle_the_ledger_once(spark, sf001):
    """Between the ledger's scan and the result there is one exchange by key, of sums; all else is broadcast."""
    text = plan(jobs.product_period_loss(spark, sf001))
    by_product = [line for line in text.splitlines() if "hashpartitioning" in line and "product_id" in line]
    assert len(by_product) == 1 and "SortMergeJoin" not in text
