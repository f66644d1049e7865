"""The keyed result sink of the streaming jobs: latest row per key, folding, replays."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from shrinklens.plans.tables import MartStore
from shrinklens.sources import read_table
from shrinklens.streaming.ledger_stream import KeyedResultSink, monthly_counts_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_row_per_key_across_batches_and_folds(spark, workdir):
    sink = KeyedResultSink(spark, workdir, ["store_id", "day"], compact_every=3)
    batches = [
        [(1, 1, 10), (1, 2, 20)],
        [(1, 1, 11), (2, 1, 5)],
        [(1, 2, 21)],
        [(3, 3, 7), (2, 1, 6)],
    ]
    for i, data in enumerate(batches):
        sink(spark.createDataFrame(data, "store_id bigint, day int, value int"), i)
    assert rows(sink.read()) == [(1, 1, 11), (1, 2, 21), (2, 1, 6), (3, 3, 7)]
    commit = MartStore(spark, workdir).current()
    assert "base" in commit.tables and len([k for k in commit.tables if k.startswith("log/")]) == 1


def test_replayed_batch_changes_nothing(spark, workdir):
    sink = KeyedResultSink(spark, workdir, ["store_id"])
    for value, number in ((10, 0), (20, 1), (20, 1)):
        sink(spark.createDataFrame([(1, value)], "store_id bigint, value int"), number)
    assert rows(sink.read()) == [(1, 20)]


def test_stream_survives_a_lost_commit_record_and_a_new_checkpoint(spark, sf001, workdir):
    landing, out = f"{workdir}/landing", f"{workdir}/out"
    moves = read_table(spark, sf001, "stock_moves").where("move_type in ('EA', 'SA', 'E9', 'S9') and document like '%/%'")
    third = F.pmod(F.xxhash64("move_id"), F.lit(3))

    def land(number):
        moves.where(third == number).coalesce(1).write.parquet(f"{landing}/{number}")

    def expected(numbers):
        counted = moves.where(third.isin(numbers)).groupBy("store_id", F.trunc("occurred_at", "month").alias("month"))
        return rows(counted.agg(F.max(F.to_date("occurred_at"))))

    land(0)
    monthly_counts_stream(spark, landing, out, f"{workdir}/first", state_partitions=2)
    last = max(Path(f"{workdir}/first/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    # As if the job stopped after publishing, before Spark recorded the batch.
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    land(1)
    monthly_counts_stream(spark, landing, out, f"{workdir}/first", state_partitions=2)
    read = KeyedResultSink(spark, out, ["store_id", "month"]).read
    assert rows(read()) == expected([0, 1])
    land(2)
    monthly_counts_stream(spark, landing, out, f"{workdir}/second", state_partitions=2)
    assert rows(read()) == expected([0, 1, 2])
