"""Ways of delivery, kept up to date as invoices stream in: straight to a store, or through a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import event_date
from .ledger_stream import KeyedResultSink, landed_stream, run_available

_FIRST_DATES = ("first_store_date", "first_warehouse_date")


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(*[F.min(c).alias(c) for c in _FIRST_DATES])


def delivery_routes_stream(
    spark: SparkSession,
    receipts_landing: str,
    lines_landing: str,
    result_root: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """When each product first came straight to a store and first through a warehouse.

    Headers and lines are two streams that are joined on receipt_id, whichever comes first and
    however late the other is. So both stay in the join's state, as three short columns for
    a header and two for a line; that state grows with the receipts and is dealt out over
    `state_partitions`. With `direct`, a product has never come through a warehouse.

    Each batch adds its own earliest dates to those published for its products. The earliest
    of several dates doesn't depend on their order or number, so neither late files nor a
    batch that runs again change the result.
    """
    day = event_date("issued_at")
    headers = landed_stream(spark, receipts_landing, "receipts").select(
        "receipt_id",
        F.when(F.col("store_id").isNotNull(), day).alias("first_store_date"),
        F.when(F.col("warehouse_id").isNotNull(), day).alias("first_warehouse_date"),
    ).where("first_store_date is not null or first_warehouse_date is not null")
    lines = landed_stream(spark, lines_landing, "receipt_lines").select("receipt_id", "product_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink = KeyedResultSink(batch.sparkSession, result_root, ["product_id"])
        found = _earliest(batch).persist()
        try:
            try:
                known = sink.read().join(found.select("product_id"), "product_id", "left_semi")
            except FileNotFoundError:  # the first batch
                known = found
            sink(_earliest(found.unionByName(known)), batch_id)
        finally:
            found.unpersist()

    joined = headers.join(lines, "receipt_id").select("product_id", *_FIRST_DATES)
    run_available(joined.writeStream.outputMode("append").foreachBatch(publish), checkpoint, spark, state_partitions)
    routes = KeyedResultSink(spark, result_root, ["product_id"]).read()
    return routes.select("product_id", *_FIRST_DATES, F.col("first_warehouse_date").isNull().alias("direct"))


# DuckDB statement of the result once both tables have streamed.
DELIVERY_ROUTES_SQL = """
select product_id, min(issued_at::date) filter (store_id is not null) as first_store_date,
       min(issued_at::date) filter (warehouse_id is not null) as first_warehouse_date,
       count(warehouse_id) = 0 as direct
from receipt_lines join receipts using (receipt_id)
where store_id is not null or warehouse_id is not null group by product_id
"""
