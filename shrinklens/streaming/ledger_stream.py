"""Structured Streaming jobs over the stock-movement ledger.

The ledger arrives as appended Parquet files (in load order, late rows included). Each
job reads them with the declared schema and keeps its result up to date; the checkpoint
folder makes a stopped job resume exactly where it stopped, so a restart neither loses
nor repeats input. No watermark is set: late rows must still correct old keys, and the
state is bounded by the keys themselves (store x month or store x day), not by the number
of rows.

Results of the keyed jobs are kept under a `MartStore` root and merged on read: each
micro-batch publishes the keys it changed as a small log table in one step. Rows hold the
complete value of their key, so a batch that runs again after a restart changes nothing;
the log is folded into a base table every few dozen batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import event_date, month_start, signed_move_value
from ..operators import counts, periods, products
from ..plans.merge import upsert_by_key
from ..plans.sizing import broadcast_if_bounded
from ..plans.tables import MartStore
from ..rules import RULES, Rules
from ..sources import SCHEMAS, check_files
from ..sources.schemas import STOCK_MOVES


def landed_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a source table under `landing` (one folder per delivery) as a stream.

    Files that have landed are checked first: one that departs from the declared schema
    stops the job before it reads anything.
    """
    deliveries = f"{landing.rstrip('/')}/*"
    schema = SCHEMAS[table]
    try:
        landed = spark.read.schema(schema).parquet(deliveries).inputFiles()
    except AnalysisException:  # nothing has landed yet
        landed = []
    check_files(spark, landed, schema, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(deliveries)


def moves_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stock-movement files under `landing` as a stream."""
    return landed_stream(spark, landing, "stock_moves", max_files_per_trigger)


class KeyedResultSink:
    """foreachBatch sink keeping a keyed result table, merged on read.

    Each micro-batch publishes only the rows it changed, as a small log table, in one
    commit; readers take the latest published row per key over the base table and the log.
    Every `compact_every` batches the log is folded into a new base. So a micro-batch writes
    in proportion to what it changed, not to the whole result. A row holds the complete value
    of its key, so a batch that runs again after a restart publishes the same rows again, and
    a stream with a new checkpoint replaces what the old one has published.
    """

    BASE = "base"
    LOG = "log/"

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int = 32):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.compact_every = compact_every

    def _resolved(self, store: MartStore, commit) -> DataFrame | None:
        parts = []
        if self.BASE in commit.tables:
            parts.append(store.read(self.BASE, commit).withColumn("_published", F.lit(-1).cast("bigint")))
        for name in sorted(k for k in commit.tables if k.startswith(self.LOG)):
            parts.append(store.read(name, commit))
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        latest = Window.partitionBy(*self.keys).orderBy(F.col("_published").desc())
        return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "_published")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = MartStore(batch.sparkSession, self.root)
        current = store.current()
        logs = tuple(k for k in (current.tables if current else {}) if k.startswith(self.LOG))
        snap = store.new_snapshot(current)
        tagged = batch.withColumn("_published", F.lit(snap.seq).cast("bigint"))
        if len(logs) + 1 >= self.compact_every:
            folded = self._resolved(store, current)
            merged = batch if folded is None else upsert_by_key(folded, batch, self.keys)
            path = snap.write(self.BASE, merged)
            store.publish(snap, {self.BASE: path}, mode=f"batch-{batch_id}", base=current, drop=logs)
        else:
            name = f"{self.LOG}{snap.seq:012d}"
            path = snap.write(name.replace("/", "-"), tagged)
            store.publish(snap, {name: path}, mode=f"batch-{batch_id}", base=current)

    def read(self) -> DataFrame:
        store = MartStore(self.spark, self.root)
        commit = store.current()
        if commit is None:
            raise FileNotFoundError(f"no results published under {self.root}")
        return self._resolved(store, commit)


def run_available(query_writer, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Run a query over everything available now, resuming from `checkpoint`.

    `state_partitions` sizes the query's state store on its first start (it is then fixed
    by the checkpoint); the session setting is restored once the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if spark is not None and state_partitions else None
    if previous is not None:
        spark.conf.set(key, str(state_partitions))
    try:
        query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_ledger(spark: SparkSession, landing: str, ledger_path: str, checkpoint: str) -> DataFrame:
    """Append every landed file to a Parquet ledger table exactly once; return the table.

    The file sink records each committed batch in its metadata log, and readers of the
    table only see committed files, so a stop mid-batch leaves nothing half-visible.
    """
    stream = moves_stream(spark, landing)
    run_available(stream.writeStream.format("parquet").option("path", ledger_path).outputMode("append"), checkpoint)
    return spark.read.schema(STOCK_MOVES).parquet(ledger_path)


def monthly_counts_stream(
    spark: SparkSession,
    landing: str,
    result_root: str,
    checkpoint: str,
    rules: Rules = RULES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Latest count-marker date per store and calendar month, all history."""
    markers = counts.count_markers(moves_stream(spark, landing), rules)
    day = event_date("occurred_at")
    monthly = markers.groupBy("store_id", month_start(day).alias("month")).agg(F.max(day).alias("count_date"))
    sink = KeyedResultSink(spark, result_root, ["store_id", "month"])
    run_available(monthly.writeStream.outputMode("update").foreachBatch(sink), checkpoint, spark, state_partitions)
    return sink.read().select("store_id", "month", "count_date")


def daily_store_loss_stream(
    spark: SparkSession,
    landing: str,
    products_df: DataFrame,
    result_root: str,
    checkpoint: str,
    rules: Rules = RULES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Rows and net unknown loss per store and day of eligible products."""
    eligible = broadcast_if_bounded(periods.eligible_ids(products.eligible_products(products_df, rules)))
    rows = periods.unknown_loss_moves(moves_stream(spark, landing), rules).join(eligible, "product_id")
    daily = rows.groupBy("store_id", event_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(signed_move_value()).alias("loss")
    )
    sink = KeyedResultSink(spark, result_root, ["store_id", "day"])
    run_available(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint, spark, state_partitions)
    return sink.read().select("store_id", "day", "row_count", "loss")


def count_calendar_stream(
    spark: SparkSession,
    landing: str,
    result_root: str,
    checkpoint: str,
    rules: Rules = RULES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Every store's three latest monthly count dates, taken from the streamed monthly counts."""
    monthly = monthly_counts_stream(spark, landing, result_root, checkpoint, rules, state_partitions)
    return counts.latest_counts(monthly, rules.counts_kept)


def open_period_loss_stream(
    spark: SparkSession,
    landing: str,
    products_df: DataFrame,
    result_root: str,
    checkpoint: str,
    rules: Rules = RULES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running unknown loss of each counted store since its latest count.

    The stream keeps, per store and day, whether the store was counted and its loss; the
    open period is cut out when the result is read, so a late count marker moves it.
    """
    moves = moves_stream(spark, landing)
    eligible = broadcast_if_bounded(periods.eligible_ids(products.eligible_products(products_df, rules)))
    day = event_date("occurred_at").alias("day")
    loss = periods.unknown_loss_moves(moves, rules).join(eligible, "product_id").select(
        "store_id", day, F.lit(False).alias("counted"), F.lit(1).alias("loss_row"), signed_move_value().alias("value")
    )
    markers = counts.count_markers(moves, rules).select(
        "store_id", day, F.lit(True).alias("counted"), F.lit(0).alias("loss_row"),
        F.lit(None).cast(loss.schema["value"].dataType).alias("value"),
    )
    daily = markers.unionByName(loss).groupBy("store_id", "day").agg(
        F.max("counted").alias("counted"), F.sum("loss_row").alias("loss_rows"), F.sum("value").alias("loss")
    )
    sink = KeyedResultSink(spark, result_root, ["store_id", "day"])
    run_available(daily.writeStream.outputMode("update").foreachBatch(sink), checkpoint, spark, state_partitions)
    days = sink.read()
    latest = days.where("counted").groupBy("store_id").agg(F.max("day").alias("d1"))
    is_open = F.col("day") > F.col("d1")
    return days.join(latest, "store_id").groupBy("store_id", "d1").agg(
        F.coalesce(F.sum(F.when(is_open, F.col("loss_rows"))), F.lit(0)).alias("open_rows"),
        F.sum(F.when(is_open, F.col("loss"))).alias("open_loss"),
    )
