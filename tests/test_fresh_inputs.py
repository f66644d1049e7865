"""A session sees ledger files that land after its first query."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shrinklens import jobs
from shrinklens.plans.refresh import refresh
from shrinklens.sources import TABLES, load_sources, table_path


@pytest.fixture()
def growing(sf001, workdir):
    """A copy of the tables whose stock movements lack the latest; and a way to land those."""
    for name in TABLES:
        source = table_path(sf001, name)
        if name != "stock_moves":
            shutil.copy(source, table_path(workdir, name))
    moves = pq.read_table(table_path(sf001, "stock_moves"))
    cut = pc.sort_indices(moves["occurred_at"])[len(moves) // 2]
    cut = moves["occurred_at"][cut.as_py()]
    early = pc.less(moves["occurred_at"], cut)
    os.mkdir(table_path(workdir, "stock_moves"))
    pq.write_table(moves.filter(early), f"{table_path(workdir, 'stock_moves')}/part-0.parquet")
    return workdir, lambda: pq.write_table(moves.filter(pc.invert(early)), f"{table_path(workdir, 'stock_moves')}/part-1.parquet")


def latest(marts):
    return {r.store_id: r.d1 for r in marts.select("store_id", "d1").distinct().collect()}


def test_new_files_reach_queries_and_refreshes(spark, sf001, growing, tmp_path):
    folder, land = growing
    before = latest(jobs.store_mart(spark, folder))
    land()
    want = latest(jobs.store_mart(spark, sf001))
    assert before != want
    assert latest(jobs.store_mart(spark, folder)) == want
    result = refresh(spark, load_sources(spark, folder), f"{tmp_path}/marts", mode="full")
    assert latest(result.store_mart()) == want
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    ids = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        ids.append(sorted(r.move_id for r in jobs.sample_loss_moves(spark, sf001, fraction=0.3).select("move_id").collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ids[0] == ids[1] and ids[0]
