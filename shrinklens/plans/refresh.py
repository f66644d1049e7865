"""Refresh jobs: the first full load and the daily incremental refresh of both marts.

Mode is decided once, before any data is read: `auto` is incremental only when both
marts are already published, so a lone surviving mart is rebuilt with the other.

Full: calendar over all stores with the two-year look-back, flags, the four roll-ups
(published as views) and both marts, written into a new snapshot and published together.

Incremental: the scope is the stores counted this month (with the grace days); the
calendar, and so the batch, covers them only, and the ledgers are read from the
incremental bound without the look-back. The store mart is upserted by store_id; the
product mart loses every row of the scope and gains the batch rows. Both new marts are
written into one snapshot and published in one step, so a stop at any moment leaves the
previous pair visible and a rerun with the same run date gives the same pair.

A guarded incremental refresh writes the batch aside and tests it store by store first.
Only the stores that pass are merged; the others keep their earlier rows in both marts. What
came of each store is published with the marts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import checks, counts, marts
from ..rules import DEFAULT_AS_OF, RULES, Rules, as_date
from ..sources import Sources
from .merge import replace_by_scope, upsert_by_key
from .run import ShrinkageRun
from .sizing import broadcast_if_bounded, kept_table
from .tables import (
    COUNT_CALENDAR,
    DEFAULT_ROWS_PER_FILE,
    PRODUCT_FLAGS,
    PRODUCT_MART,
    REFRESH_OUTCOMES,
    STORE_MART,
    Commit,
    MartStore,
    Snapshot,
)

MODES = ("auto", "full", "incremental")


@dataclass(frozen=True)
class RefreshResult:
    mode: str
    commit: Commit
    store: MartStore

    def store_mart(self) -> DataFrame:
        """The published store mart, in its published (narrow) columns."""
        return self.store.read(STORE_MART, self.commit).select(*marts.STORE_MART_COLUMNS)

    def store_mart_full(self) -> DataFrame:
        return self.store.read(STORE_MART, self.commit).select(*marts.FULL_STORE_MART_COLUMNS)

    def product_mart(self) -> DataFrame:
        return self.store.read(PRODUCT_MART, self.commit).select(*marts.PRODUCT_MART_COLUMNS)

    def outcomes(self) -> DataFrame:
        """What came of each store that the last guarded refresh tested."""
        return self.store.read(REFRESH_OUTCOMES, self.commit)


def resolve_mode(store: MartStore, mode: str, commit: Commit | None = None) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if mode == "auto":
        return "incremental" if store.has_marts(commit) else "full"
    return mode


def batch_run(sources: Sources, as_of, *, bound: str = "safe", rules: Rules = RULES) -> ShrinkageRun:
    """The scoped run of a daily refresh: stores counted this month, read from the bound.

    The scope and the calendar come from the days of counts, which are written first, so the
    movements are read once for both.
    """
    markers = kept_table(counts.count_days(sources.stock_moves, as_of, rules), "count_days")
    scope = counts.active_stores(markers, as_of, rules)
    return ShrinkageRun(sources, as_of, scope=scope, bound=bound, markers=markers, rules=rules)


def _tested(snap: Snapshot, run: ShrinkageRun, scope: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, str]:
    """The batch's store and product rows of the stores that pass, these stores, and the table of all outcomes.

    The rows are read back from where they were written, so what is tested is what is merged.
    """
    read = snap.store.spark.read.parquet
    store_rows = read(snap.write(f"{STORE_MART}_batch", run.store_mart_full))
    product_rows = read(snap.write(f"{PRODUCT_MART}_batch", run.product_mart))
    outcomes = snap.write(REFRESH_OUTCOMES, checks.batch_outcomes(store_rows, product_rows, scope))
    passed = broadcast_if_bounded(read(outcomes).where("published").select("store_id"), run.broadcast_max_rows, "passed_stores")
    return store_rows.join(passed, "store_id", "left_semi"), product_rows.join(passed, "store_id", "left_semi"), passed, outcomes


def refresh(
    spark: SparkSession,
    sources: Sources,
    root: str,
    as_of=DEFAULT_AS_OF,
    *,
    mode: str = "auto",
    bound: str = "safe",
    guarded: bool = False,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    rules: Rules = RULES,
) -> RefreshResult:
    """Run one refresh of the marts under `root` and publish the result.

    With `guarded`, an incremental refresh leaves out the stores whose new rows fail a test. A
    full load has no earlier rows to fall back on and is published as it is.
    """
    store = MartStore(spark, root)
    previous = store.current()
    mode = resolve_mode(store, mode, previous)
    as_of = as_date(as_of)
    if mode == "full":
        run = ShrinkageRun(sources, as_of, rules=rules)
    elif previous is None:
        raise FileNotFoundError(f"no published marts under {root}; run a full refresh first")
    else:
        run = batch_run(sources, as_of, bound=bound, rules=rules)
    run.publish_views()
    # Both marts read the same two bases; keep them for the second write.
    bases = [run.loss_base.persist(StorageLevel.MEMORY_AND_DISK), run.sales_base.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        snap = store.new_snapshot(previous)
        new_store_mart, new_product_mart, tables = run.store_mart_full, run.product_mart, {}
        if mode == "incremental":
            # One row per refreshed store: broadcast to the anti join if measured small, so the
            # published product mart is filtered in place instead of shuffled by store.
            scope = run.calendar_for_join.select("store_id")
            if guarded:
                new_store_mart, new_product_mart, scope, tables[REFRESH_OUTCOMES] = _tested(snap, run, scope)
            else:
                # The upsert reads the new rows twice: for their keys and for themselves.
                new_store_mart = kept_table(new_store_mart, f"{STORE_MART}_batch")
            new_store_mart = upsert_by_key(
                store.read(STORE_MART, previous).select(*marts.FULL_STORE_MART_COLUMNS), new_store_mart, ["store_id"]
            )
            new_product_mart = replace_by_scope(
                store.read(PRODUCT_MART, previous).select(*marts.PRODUCT_MART_COLUMNS), new_product_mart, scope
            )
        # Calendar and flags are published from the tables that the ledgers were joined with:
        # worked out again, they would read the movements and receipts once more.
        tables |= {
            COUNT_CALENDAR: snap.write(COUNT_CALENDAR, run.calendar_for_join, rows_per_file=rows_per_file),
            PRODUCT_FLAGS: snap.write(PRODUCT_FLAGS, run.flags_for_join, rows_per_file=rows_per_file),
            PRODUCT_MART: snap.write(PRODUCT_MART, new_product_mart, rows_per_file=rows_per_file),
            STORE_MART: snap.write(STORE_MART, new_store_mart, rows_per_file=rows_per_file),
        }
        commit = store.publish(snap, tables, as_of=as_of, mode=mode, base=previous)
    finally:
        for df in bases:
            df.unpersist()
    return RefreshResult(mode, commit, store)


def refill_history(store: MartStore, filled: DataFrame, table: str = "store_mart_history") -> DataFrame:
    """Publish `filled` in the history table: its run dates lose their old rows, all others keep theirs."""
    snap = store.new_snapshot()
    fresh = store.spark.read.parquet(snap.write(f"{table}_filled", filled))
    held = store.current()
    if held is not None and table in held.tables:
        fresh = replace_by_scope(store.read(table, held), fresh, fresh, key="run_date")
    return store.read(table, store.replace_table(table, fresh))
