"""Refresh jobs, snapshot publishing and keyed merges on the hand-worked case."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pyarrow.parquet as pq
import pytest

import builders as b
from shrinklens.operators import marts
from shrinklens.operators.checks import batch_outcomes
from shrinklens.plans.merge import delete_by_scope, replace_by_scope, upsert_by_key
from shrinklens.plans.refresh import batch_run, refresh, resolve_mode
from shrinklens.plans.run import ShrinkageRun
from shrinklens.plans.tables import COUNT_CALENDAR, PRODUCT_FLAGS, PRODUCT_MART, STORE_MART, MartStore, with_buckets, write_parquet

D = dt.date


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_publishes_both_marts(spark, workdir):
    src = b.golden(spark)
    result = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="auto")
    assert result.mode == "full"
    run = ShrinkageRun(src, b.GOLDEN_AS_OF)
    assert rows(result.store_mart()) == rows(run.store_mart)
    assert rows(result.product_mart()) == rows(run.product_mart)
    assert list(result.store_mart_full().columns) == list(marts.FULL_STORE_MART_COLUMNS)
    store = MartStore(spark, workdir)
    assert store.has_marts()
    assert resolve_mode(store, "auto") == "incremental"


def test_full_refresh_is_repeatable(spark, workdir):
    src = b.golden(spark)
    first = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="full")
    second = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="full")
    assert second.commit.seq == first.commit.seq + 1
    assert rows(first.store_mart()) == rows(second.store_mart())
    assert rows(first.product_mart()) == rows(second.product_mart())


def test_incremental_refresh_replaces_only_active_stores(spark, workdir):
    src = b.golden(spark)
    refresh(spark, src, workdir, D(2024, 6, 30), mode="full")
    before = {r.store_id: r for r in MartStore(spark, workdir).read(STORE_MART).collect()}
    result = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="auto")
    assert result.mode == "incremental"
    after = {r.store_id: r for r in result.store_mart_full().collect()}
    full = {r.store_id: r for r in ShrinkageRun(src, b.GOLDEN_AS_OF).store_mart_full.collect()}
    # Stores 1 and 2 counted in July: replaced; store 3 was not: kept as it was.
    assert after[1] == full[1]
    assert after[2].sales_cur == full[2].sales_cur
    assert after[3] == before[3]


def test_guarded_refresh_keeps_the_old_rows_of_stores_that_fail(spark, workdir):
    src = b.golden(spark)
    refresh(spark, src, workdir, D(2024, 6, 30), mode="full")
    store = MartStore(spark, workdir)
    old = {t: store.read(t).drop("store_bucket", "product_bucket").collect() for t in (STORE_MART, PRODUCT_MART)}
    # Store 2 is listed twice in the roster by now, and store 4 was counted but is in no roster.
    marker = b.move(90, 4, 10, "2024-07-08 10:00:00", "SA", "9/1", 1, 10)
    src = src.with_tables(
        store_roster=b.frame(spark, "store_roster", [*b.GOLDEN_ROSTER, b.GOLDEN_ROSTER[1]]),
        stock_moves=b.frame(spark, "stock_moves", [*b.GOLDEN_MOVES, marker]),
    )
    result = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental", guarded=True)
    outcomes = sorted(map(tuple, result.outcomes().collect()))
    assert outcomes == [(1, True, None), (2, False, "repeated"), (4, False, "missing")]
    fresh = batch_run(src, b.GOLDEN_AS_OF)
    for table, new, found in (
        (STORE_MART, fresh.store_mart_full, result.store_mart_full()), (PRODUCT_MART, fresh.product_mart, result.product_mart())
    ):
        expected = [r for r in new.collect() if r.store_id == 1] + [r for r in old[table] if r.store_id != 1]
        assert sorted(map(tuple, found.collect()), key=repr) == sorted((tuple(r[c] for c in found.columns) for r in expected), key=repr)
    again = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental", guarded=True)
    assert sorted(map(tuple, again.outcomes().collect())) == outcomes
    assert sorted(map(repr, again.product_mart().collect())) == sorted(map(repr, result.product_mart().collect()))


def test_sums_that_differ_fail_the_batch(spark):
    run = ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF)
    short = run.product_mart.where("not (store_id = 1 and product_id = 20)")
    found = batch_outcomes(run.store_mart_full, short, run.count_calendar)
    assert ("sums" in {r.problem for r in found.where("store_id = 1").collect()}) and found.where("published").count()


def test_rerun_changes_nothing(spark, workdir):
    src = b.golden(spark)
    refresh(spark, src, workdir, D(2024, 6, 30), mode="full")
    first = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental")
    second = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental")
    assert rows(first.store_mart_full()) == rows(second.store_mart_full())
    assert rows(first.product_mart()) == rows(second.product_mart())


def _counted(spark, src, name):
    """`src` with a table that counts its rows whenever they are read, and the count."""
    table, n_read = getattr(src, name), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return src.with_tables(**{name: table.mapInArrow(count, table.schema)}), n_read


def test_a_refresh_works_out_calendar_and_flags_once(spark, workdir):
    src, moves = _counted(spark, b.golden(spark), "stock_moves")
    src, lines = _counted(spark, src, "receipt_lines")
    # The movements are read for the calendar, with the stores of a daily refresh, and for the losses.
    for as_of, mode in ((D(2024, 6, 30), "full"), (b.GOLDEN_AS_OF, "incremental")):
        moves.value = lines.value = 0
        commit = refresh(spark, src, workdir, as_of, mode=mode).commit
        assert (moves.value, lines.value) == (2 * len(b.GOLDEN_MOVES), len(b.GOLDEN_RECEIPT_LINES))
        run = ShrinkageRun(src, as_of) if mode == "full" else batch_run(src, as_of)
        store = MartStore(spark, workdir)
        assert rows(store.read(COUNT_CALENDAR, commit)) == rows(run.count_calendar)
        assert rows(store.read(PRODUCT_FLAGS, commit)) == rows(run.product_flags)


def test_vanished_product_leaves_the_product_mart(spark, workdir):
    refresh(spark, b.golden(spark), workdir, b.GOLDEN_AS_OF, mode="full")
    moves = [m for m in b.GOLDEN_MOVES if m[2] != 20]
    sales = [s for s in b.GOLDEN_SALES if s[2] != 20]
    result = refresh(spark, b.golden(spark, moves, sales), workdir, b.GOLDEN_AS_OF, mode="incremental")
    keys = {(r.store_id, r.product_id) for r in result.product_mart().collect()}
    assert (1, 20) not in keys
    assert (3, 10) in keys


def test_stopped_refresh_is_invisible(spark, workdir):
    src = b.golden(spark)
    refresh(spark, src, workdir, D(2024, 6, 30), mode="full")
    store = MartStore(spark, workdir)
    before = store.current()
    before_rows = rows(store.read(STORE_MART))
    # A refresh that wrote its new store mart and stopped before publishing.
    stopped = store.new_snapshot()
    stopped.write(STORE_MART, ShrinkageRun(src, b.GOLDEN_AS_OF).store_mart_full)
    assert store.current() == before
    assert rows(store.read(STORE_MART)) == before_rows
    clean = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental")
    assert clean.commit.seq == before.seq + 1


def test_upsert_replaces_matches_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "store_id bigint, v string")
    batch = spark.createDataFrame([(1, "x"), (4, "y")], "store_id bigint, v string")
    once = upsert_by_key(target, batch, ["store_id"])
    twice = upsert_by_key(once, batch, ["store_id"])
    assert rows(once) == [(1, "x"), (2, "c"), (3, "d"), (4, "y")]
    assert rows(twice) == rows(once)


def test_delete_and_replace_by_scope(spark):
    target = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (2, 10)], "store_id bigint, product_id bigint")
    scope = spark.createDataFrame([(1,), (5,)], "store_id bigint")
    batch = spark.createDataFrame([(1, 10)], "store_id bigint, product_id bigint")
    assert rows(delete_by_scope(target, scope)) == [(2, 10), (2, 10)]
    assert rows(replace_by_scope(target, batch, scope)) == [(1, 10), (2, 10), (2, 10)]


def _partition_files(path):
    out = {}
    for f in glob.glob(f"{path}/store_bucket=*/product_bucket=*/*.parquet"):
        out.setdefault(os.path.dirname(f), []).append(f)
    return out


def test_hash_buckets_and_compaction(spark, workdir):
    mart = ShrinkageRun(b.golden(spark), b.GOLDEN_AS_OF).product_mart
    store = MartStore(spark, workdir)
    snap = store.new_snapshot()
    commit = store.publish(snap, {PRODUCT_MART: snap.write(PRODUCT_MART, mart, rows_per_file=1)})
    path = commit.tables[PRODUCT_MART]
    for folder, files in _partition_files(path).items():
        table = pq.read_table(files).to_pandas()
        sb = int(folder.split("store_bucket=")[1].split("/")[0])
        pb = int(folder.split("product_bucket=")[1])
        expected = with_buckets(spark.createDataFrame(table[["store_id", "product_id"]])).collect()
        assert {(r.store_bucket, r.product_bucket) for r in expected} == {(sb, pb)}
        assert pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "ZSTD"
    compacted = store.compact(PRODUCT_MART, rows_per_file=2)
    new_path = compacted.tables[PRODUCT_MART]
    assert new_path != path
    for folder, files in _partition_files(new_path).items():
        n = sum(pq.ParquetFile(f).metadata.num_rows for f in files)
        assert len(files) <= math.ceil(n / 2)
        assert all(pq.ParquetFile(f).metadata.num_rows <= 2 for f in files)
    cols = list(marts.PRODUCT_MART_COLUMNS)
    assert rows(store.read(PRODUCT_MART).select(*cols)) == rows(mart)


def test_a_store_that_fills_a_bucket_is_written_by_several_tasks(spark, workdir):
    heavy = spark.range(4000).selectExpr("1L as store_id", "3L as product_id", "id % 1000 as v")
    light = spark.range(50).selectExpr("id as store_id", "id as product_id", "id as v")
    df = heavy.union(light)
    write_parquet(with_buckets(df), f"{workdir}/t", bucketed=True, rows_per_file=900)
    sizes = {}
    for folder, files in _partition_files(f"{workdir}/t").items():
        sizes[folder] = [pq.ParquetFile(f).metadata.num_rows for f in files]
        assert len(files) == math.ceil(sum(sizes[folder]) / 900)
        tasks = {os.path.basename(f).split("-")[1] for f in files}
        assert len(tasks) == len(files)
    largest = max(sizes.values(), key=sum)
    assert len(largest) == 5 and max(largest) <= 900
    assert rows(spark.read.parquet(f"{workdir}/t").select(*df.columns)) == rows(df)


def test_an_empty_bucketed_table_can_be_written(spark, workdir):
    write_parquet(with_buckets(spark.createDataFrame([], "store_id bigint, product_id bigint")), f"{workdir}/t", bucketed=True)
    assert not _partition_files(f"{workdir}/t")


def test_writer_refuses_an_existing_folder(spark, workdir):
    df = spark.createDataFrame([(1,)], "store_id bigint")
    write_parquet(df, f"{workdir}/t")
    with pytest.raises(Exception):
        write_parquet(df, f"{workdir}/t")


def test_cancelled_refresh_leaves_a_whole_pair_and_reruns_clean(spark, workdir, tmp_path):
    import threading
    import time

    src = b.golden(spark)
    refresh(spark, src, workdir, D(2024, 6, 30), mode="full")
    store = MartStore(spark, workdir)
    before = store.current()
    errors = []

    def run():
        spark.sparkContext.setJobGroup("stop-me", "refresh to stop", interruptOnCancel=True)
        try:
            refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental")
        except Exception as exc:
            errors.append(exc)

    worker = threading.Thread(target=run)
    worker.start()
    deadline = time.time() + 60
    # Stop it once it has started writing its snapshot.
    while not glob.glob(f"{workdir}/snapshots/{before.seq + 1:012d}-*/*") and time.time() < deadline:
        time.sleep(0.05)
    while worker.is_alive():  # a single call could fall between two jobs
        spark.sparkContext.cancelJobGroup("stop-me")
        time.sleep(0.02)
    worker.join()
    now = store.current()
    assert errors and now == before
    assert store.has_marts(now)
    clean_dir = str(tmp_path / "clean")
    refresh(spark, src, clean_dir, D(2024, 6, 30), mode="full")
    clean = refresh(spark, src, clean_dir, b.GOLDEN_AS_OF, mode="incremental")
    rerun = refresh(spark, src, workdir, b.GOLDEN_AS_OF, mode="incremental")
    assert rows(rerun.store_mart_full()) == rows(clean.store_mart_full())
    assert rows(rerun.product_mart()) == rows(clean.product_mart())
