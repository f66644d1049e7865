"""The mart as past run dates would have published it, and ledgers without repeated lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import builders as b
from shrinklens import jobs
from shrinklens.operators import cleaning, history
from shrinklens.plans.run import ShrinkageRun
from shrinklens.sources import SCHEMAS, LazySources


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_month_ends():
    assert history.month_ends("2024-03-31", 2) == [dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert history.month_ends("2024-01-30", 1) == [dt.date(2023, 12, 31)]
    assert len(history.month_ends("2025-01-03", 24)) == 24


def test_each_month_is_the_mart_of_its_day(spark, sf001, workdir):
    found = jobs.store_mart_history(spark, sf001, months=3, root=workdir)
    sources = LazySources(spark, sf001).materialize()
    for run_date in (dt.date(2024, 10, 31), dt.date(2024, 12, 31)):
        known = F.to_date("loaded_at") <= F.lit(run_date)
        cut = sources.with_tables(stock_moves=sources.stock_moves.where(known), sales_ledger=sources.sales_ledger.where(known))
        columns = [c for c in found.columns if c != "run_date"]
        expected = ShrinkageRun(cut, run_date).store_mart.select(*columns).distinct()
        assert rows(found.where(F.col("run_date") == run_date).select(*columns)) == rows(expected)
    again = jobs.store_mart_history(spark, sf001, as_of="2024-12-31", months=1, root=workdir)
    assert rows(again) == rows(found)


def test_each_ledger_is_read_once(spark, sf001):
    sources = LazySources(spark, sf001)
    days = history.known_loss(sources.stock_moves, sources.products, history.month_ends("2025-01-03", 24))
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("loaded_at") and plan.count("Relation") == 2  # the ledger and the products


def test_clean_ledgers_change_nothing_when_a_line_comes_again(spark):
    # Made up: a marker whose code was typed in lower case with a space before it, and a repeated line.
    typed = b.move(90, 1, 10, "2024-07-10 09:00:00", " sa", "9/1", 1, 10)
    moves = spark.createDataFrame([*b.GOLDEN_MOVES, typed, b.GOLDEN_MOVES[1], b.GOLDEN_MOVES[1]], SCHEMAS["stock_moves"])
    found = rows(cleaning.corrections(moves, "move_id", "stock_moves"))
    assert found == sorted(
        [("stock_moves", 2, "repeated line", None, None)] * 2 + [("stock_moves", 90, "movement code", " sa", "SA")], key=repr
    )
    clean = cleaning.clean_ledger(moves, "move_id")
    assert clean.count() == len(b.GOLDEN_MOVES) + 1
    assert rows(cleaning.clean_ledger(moves.union(moves), "move_id")) == rows(clean)
    assert cleaning.corrections(clean, "move_id", "stock_moves").count() == 0


def test_tasks_that_clean_a_ledger_stay_small(spark):
    """Lines that compress well are not left to a few large tasks."""
    ledger = spark.range(4_000_000).selectExpr("id as move_id", "'SA' as move_type")
    tasks = cleaning.clean_ledger(ledger, "move_id").groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 4_000_000 and max(n for _, n in tasks) < 300_000


def test_restatement_of_clean_ledgers_gives_equal_pairs(spark, sf001, workdir):
    sources = LazySources(spark, sf001).materialize()
    cleaned = {"stock_moves": "move_id", "sales_ledger": "sale_id"}
    for name in sources.names():
        table = getattr(sources, name)
        table = cleaning.clean_ledger(table, cleaned[name]) if name in cleaned else table
        table.write.parquet(f"{workdir}/{name}.parquet")
    found = jobs.clean_ledger_restatement(spark, workdir, path=f"{workdir}/records").collect()
    assert found and all(tuple(r)[1:5] == tuple(r)[5:] for r in found)
    assert spark.read.parquet(f"{workdir}/records").count() == 0
    delivered = jobs.clean_ledger_restatement(spark, sf001)
    assert rows(delivered.select("store_id", *[c for c in delivered.columns if c.startswith("clean_")])) == sorted(
        (tuple(r)[:1] + tuple(r)[5:] for r in found), key=repr
    )
