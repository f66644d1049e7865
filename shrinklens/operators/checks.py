"""Data checks around the marts: freshness, key hygiene, orphans, duplicates, consistency.

Each check returns the offending rows (or a one-row summary); an empty result means the
check passes. Large ledgers are reduced by key with map-side partial aggregation before
anything is compared, so a check costs about one pass over a ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import event_date, signed_move_value
from ..rules import RULES, Rules
from . import counts, marts, periods, products, rollups

STORE_MEASURES = tuple(rollups.loss_columns()) + tuple(rollups.sales_columns())


def freshness_check(moves: DataFrame, store_mart: DataFrame, rules: Rules = RULES) -> DataFrame:
    """latest_count: the largest d1 in the mart; pending: count markers dated after it.

    One row. pending is 0 when the mart has no count date. The comparison value is a
    scalar subquery, so nothing passes through the driver.
    """
    latest = store_mart.select(F.max("d1").alias("latest_count")).scalar()
    markers = counts.count_markers(moves, rules)
    pending = markers.where(event_date("occurred_at") > latest).agg(F.count(F.lit(1)).alias("pending"))
    return pending.select(latest.alias("latest_count"), F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))


def pending_counts_by_store(moves: DataFrame, store_mart: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Per mart store with a d1: markers dated after d1 and the latest such date."""
    mart = store_mart.where(F.col("d1").isNotNull()).select("store_id", "d1").distinct()
    day = event_date("occurred_at")
    late = (
        counts.count_markers(moves, rules)
        .select("store_id", day.alias("day"))
        .join(mart, "store_id")
        .where(F.col("day") > F.col("d1"))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("pending"), F.max("day").alias("latest_marker"))
    )
    return mart.join(late, "store_id", "left").select(
        "store_id", "d1", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"), "latest_marker"
    )


def validate_dimension_keys(
    store_roster: DataFrame, store_security: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Dimension keys held by more than one row; NULL keys are not reported."""
    checks = [
        ("store_roster", store_roster, "store_id"),
        ("store_security", store_security, "store_id"),
        ("products", products, "product_id"),
        ("categories", categories, "category_code"),
    ]
    out = None
    for name, df, key in checks:
        repeated = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        )
        out = repeated if out is None else out.unionByName(repeated)
    return out


def orphan_moves(moves: DataFrame, sales: DataFrame, products: DataFrame, store_roster: DataFrame) -> DataFrame:
    """Ledger rows whose product has no master row or whose store has no roster row.

    Each ledger is first reduced to a row count per key, so the anti joins see one row
    per product or store instead of one per movement.
    """
    product_ids = products.select("product_id").distinct()
    store_ids = store_roster.select("store_id").distinct()
    out = None
    for ledger_name, ledger in (("stock_moves", moves), ("sales_ledger", sales)):
        for reason, key, known in (("unknown_product", "product_id", product_ids), ("unknown_store", "store_id", store_ids)):
            per_key = ledger.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            orphans = per_key.join(known, key, "left_anti").agg(
                F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("key_count")
            )
            summary = orphans.where(F.col("key_count") > 0).select(
                F.lit(ledger_name).alias("ledger"),
                F.lit(reason).alias("reason"),
                F.col("row_count").cast("bigint"),
                F.col("key_count").cast("bigint"),
            )
            out = summary if out is None else out.unionByName(summary)
    return out


def row_fingerprints(df: DataFrame) -> tuple:
    """Two independent 64-bit hashes of a whole row, NULLs included.

    Spark's hashes skip NULL values, so each column is hashed next to its own NULL flag;
    two rows that differ only in which column is NULL still hash apart.
    """
    parts = [p for c in df.columns for p in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def duplicate_ledger_rows(moves: DataFrame, sales: DataFrame) -> DataFrame:
    """Line ids held by more than one row, and whether all copies are identical.

    One aggregation per ledger on the line id, shuffling only the id, a count and two
    row fingerprints (partially aggregated map-side) instead of whole rows: the copies
    of an id are identical when both fingerprints agree across them. Two differing rows
    would have to collide on 128 hash bits to be reported identical.
    """
    out = None
    for ledger_name, ledger, key in (("stock_moves", moves, "move_id"), ("sales_ledger", sales, "sale_id")):
        h1, h2 = row_fingerprints(ledger)
        per_id = (
            ledger.select(key, h1.alias("h1"), h2.alias("h2"))
            .groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                (F.min("h1") == F.max("h1")).alias("same1"),
                (F.min("h2") == F.max("h2")).alias("same2"),
            )
            .where(F.col("copies") > 1)
            .select(
                F.lit(ledger_name).alias("ledger"),
                F.col(key).alias("row_id"),
                F.col("copies").cast("bigint"),
                (F.col("same1") & F.col("same2")).alias("identical"),
            )
        )
        out = per_id if out is None else out.unionByName(per_id)
    return out


def _differences(pairs: list[tuple[str, Column, Column, Column]], label: str, left: str, right: str) -> Column:
    """An array of (label, left, right) structs for the measures whose test is true."""
    return F.filter(
        F.array(
            *[
                F.when(test, F.struct(F.lit(name).alias(label), lval.alias(left), rval.alias(right)))
                for name, test, lval, rval in pairs
            ]
        ),
        lambda x: x.isNotNull(),
    )


def mart_consistency_check(store_mart_full: DataFrame, product_mart: DataFrame) -> DataFrame:
    """(store, measure) pairs where the product mart does not add up to the store mart."""
    store_values = store_mart_full.select("store_id", *STORE_MEASURES).distinct()
    product_sums = (
        product_mart.distinct()
        .groupBy("store_id")
        .agg(*[F.sum(m).alias(f"p_{m}") for m in STORE_MEASURES])
    )
    joined = store_values.join(product_sums, "store_id", "left")
    pairs = [
        (m, ~F.col(m).eqNullSafe(F.col(f"p_{m}")), F.col(m).cast("string"), F.col(f"p_{m}").cast("string"))
        for m in STORE_MEASURES
    ]
    return (
        joined.select("store_id", F.explode(_differences(pairs, "measure", "store_value", "product_sum")).alias("d"))
        .select("store_id", "d.measure", "d.store_value", "d.product_sum")
    )


def batch_outcomes(store_mart_full: DataFrame, product_mart: DataFrame, scope: DataFrame) -> DataFrame:
    """Whether each store of the scope has sound rows in a batch of both marts, and if not, why.

    problem is the first that holds: 'missing' without a store-mart row, 'repeated' with more
    than one, 'sums' when the store's products don't add up to its row; published is true
    without one. A store with a third of all products is summed in parts.
    """
    rows = store_mart_full.groupBy("store_id").agg(F.count("*").alias("rows"))
    unequal = mart_consistency_check(store_mart_full, product_mart).select("store_id", F.lit(True).alias("unequal")).distinct()
    problem = (
        F.when(F.col("rows").isNull(), "missing").when(F.col("rows") > 1, "repeated").when(F.col("unequal"), "sums").alias("problem")
    )
    tested = scope.select("store_id").distinct().join(rows, "store_id", "left").join(unequal, "store_id", "left")
    return tested.select("store_id", problem).select("store_id", F.col("problem").isNull().alias("published"), "problem")


def _values_per_store(mart: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's values over a store's rows, sorted: a row per repeated roster entry."""
    return mart.groupBy("store_id").agg(*[F.array_sort(F.collect_list(c)).alias(c) for c in columns])


def _plain_text(values: Column, dtype: str) -> Column:
    """The values, comma-separated; doubles without an exponent or trailing zeros."""
    if dtype == "double":
        return F.array_join(F.transform(values, lambda x: F.regexp_replace(F.format_string("%.20f", x), r"\.?0+$", "")), ", ")
    return F.array_join(F.transform(values, lambda x: x.cast("string")), ", ")


def compare_store_marts(incremental: DataFrame, full: DataFrame, stores: DataFrame) -> DataFrame:
    """Differences between two store marts for the given stores.

    A store in only one mart gives one row with column_name '*'; otherwise one row per
    column whose values are non-NULL on both sides and differ (doubles within relative 1e-9).
    All rows of a store are compared; several values of a column are listed in order.
    """
    columns = [c for c in marts.FULL_STORE_MART_COLUMNS if c != "store_id"]
    scope = stores.select("store_id").distinct()
    a = _values_per_store(incremental.join(scope, "store_id", "left_semi"), columns).withColumn("_in_a", F.lit(True))
    b = _values_per_store(full.join(scope, "store_id", "left_semi"), columns).withColumn("_in_b", F.lit(True))
    joined = a.alias("a").join(b.alias("b"), "store_id", "full")
    types = dict(full.dtypes)

    def differs(c: str) -> Column:
        left, right = F.col(f"a.{c}"), F.col(f"b.{c}")
        if types[c] == "double":
            apart = F.exists(
                F.zip_with(left, right, lambda x, y: F.abs(x - y) > F.greatest(F.abs(x), F.abs(y)) * 1e-9), lambda d: d
            )
        else:
            apart = left != right
        return (F.size(left) > 0) & (F.size(right) > 0) & ((F.size(left) != F.size(right)) | apart)

    pairs = [
        (c, differs(c), _plain_text(F.col(f"a.{c}"), types[c]), _plain_text(F.col(f"b.{c}"), types[c])) for c in columns
    ]
    one_side = F.col("_in_a").isNull() | F.col("_in_b").isNull()
    missing = F.array(
        F.struct(
            F.lit("*").alias("column_name"),
            F.when(F.col("_in_a"), F.lit("present")).alias("incremental_value"),
            F.when(F.col("_in_b"), F.lit("present")).alias("full_value"),
        )
    )
    diffs = F.when(one_side, missing).otherwise(_differences(pairs, "column_name", "incremental_value", "full_value"))
    return joined.select("store_id", F.explode(diffs).alias("d")).select(
        "store_id", "d.column_name", "d.incremental_value", "d.full_value"
    )


def stores_without_counts(store_roster: DataFrame, monthly: DataFrame) -> DataFrame:
    """Roster stores with fewer than three monthly counts in the look-back."""
    per_store = monthly.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("counts"), F.max("count_date").alias("last_count")
    )
    return (
        store_roster.select("store_id").distinct()
        .join(per_store, "store_id", "left")
        .select("store_id", F.coalesce("counts", F.lit(0)).cast("int").alias("counts"), "last_count")
        .where(F.col("counts") < RULES.counts_kept)
    )


def sales_without_loss_stores(store_mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mart stores with sales but no count dates, and whether the calendar has them."""
    candidates = (
        store_mart.where(F.col("d1").isNull() & (F.col("sales_cur").isNotNull() | F.col("sales_prev").isNotNull()))
        .select("store_id", "sales_cur", "sales_prev")
        .distinct()
    )
    counted = calendar.select("store_id", F.lit(True).alias("counted"))
    return candidates.join(counted, "store_id", "left").select(
        "store_id", "sales_cur", "sales_prev", F.coalesce("counted", F.lit(False)).alias("counted")
    )


def late_moves_report(moves: DataFrame, calendar: DataFrame, eligible: DataFrame, as_of, rules: Rules = RULES) -> DataFrame:
    """Unknown-loss rows that reached the ledger after the count closing their period."""
    rows = periods.lookback_moves(periods.unknown_loss_moves(moves, rules), as_of, rules)
    day, loaded = event_date("occurred_at"), F.to_date("loaded_at")
    value = signed_move_value()
    late_cur = (day > F.col("d2")) & (day <= F.col("d1")) & (loaded > F.col("d1"))
    late_prev = (day > F.col("d3")) & (day <= F.col("d2")) & (loaded > F.col("d2"))
    per_product = (
        rows.join(calendar.select("store_id", "d1", "d2", "d3"), "store_id")
        .where(late_cur | late_prev)
        .groupBy("store_id", "product_id")
        .agg(
            F.count(F.when(late_cur, F.lit(1))).alias("late_rows_cur"),
            F.sum(F.when(late_cur, value)).alias("late_value_cur"),
            F.count(F.when(late_prev, F.lit(1))).alias("late_rows_prev"),
            F.sum(F.when(late_prev, value)).alias("late_value_prev"),
        )
        .join(periods.eligible_ids(eligible), "product_id")
    )
    return (
        per_product.groupBy("store_id")
        .agg(
            F.sum("late_rows_cur").cast("bigint").alias("late_rows_cur"),
            F.sum("late_value_cur").alias("late_value_cur"),
            F.sum("late_rows_prev").cast("bigint").alias("late_rows_prev"),
            F.sum("late_value_prev").alias("late_value_prev"),
        )
        .where((F.col("late_rows_cur") + F.col("late_rows_prev")) > 0)
    )


__all__ = [
    "batch_outcomes",
    "compare_store_marts",
    "duplicate_ledger_rows",
    "freshness_check",
    "late_moves_report",
    "mart_consistency_check",
    "orphan_moves",
    "pending_counts_by_store",
    "sales_without_loss_stores",
    "stores_without_counts",
    "validate_dimension_keys",
]


# DuckDB statements stating what the checks return at the default run date 2025-01-03.
VALIDATE_DIMENSION_KEYS_SQL = """
select 'store_roster' as table_name, cast(store_id as varchar) as key_value, count(*) as row_count
from store_roster where store_id is not null group by 2 having count(*) > 1
union all
select 'store_security', cast(store_id as varchar), count(*) from store_security where store_id is not null group by 2 having count(*) > 1
union all
select 'products', cast(product_id as varchar), count(*) from products where product_id is not null group by 2 having count(*) > 1
union all
select 'categories', category_code, count(*) from categories where category_code is not null group by 2 having count(*) > 1
"""


def _orphan_sql(ledger: str, reason: str, key: str, known: str) -> str:
    return f"""
select * from (
  select '{ledger}' as ledger, '{reason}' as reason, count(*) as row_count, count(distinct {key}) as key_count
  from {ledger} where {key} not in (select {key} from {known})) t
where row_count > 0"""


ORPHAN_MOVES_SQL = "\nunion all".join(
    _orphan_sql(ledger, reason, key, known)
    for ledger in ("stock_moves", "sales_ledger")
    for reason, key, known in (("unknown_product", "product_id", "products"), ("unknown_store", "store_id", "store_roster"))
)

DUPLICATE_LEDGER_ROWS_SQL = """
select 'stock_moves' as ledger, move_id as row_id, sum(n) as copies, count(*) = 1 as identical
from (select move_id, n from (select *, count(*) as n from stock_moves group by all)) v
group by move_id having sum(n) > 1
union all
select 'sales_ledger', sale_id, sum(n), count(*) = 1
from (select sale_id, n from (select *, count(*) as n from sales_ledger group by all)) v
group by sale_id having sum(n) > 1
"""

LATE_MOVES_REPORT_SQL = f"""
with cal as ({counts.COUNT_CALENDAR_SQL}),
     r as (select store_id, cast(occurred_at as date) as day, cast(loaded_at as date) as loaded,
                  {periods.SIGNED_VALUE_SQL} as value
           from stock_moves
           where {periods.UNKNOWN_LOSS_PREDICATE_SQL} and occurred_at >= timestamp '2023-01-03 00:00:00'
             and product_id in (select product_id from ({products.ELIGIBLE_PRODUCTS_SQL}) e)),
     t as (select r.store_id,
                  count(case when day > d2 and day <= d1 and loaded > d1 then 1 end) as late_rows_cur,
                  sum(case when day > d2 and day <= d1 and loaded > d1 then value end) as late_value_cur,
                  count(case when day > d3 and day <= d2 and loaded > d2 then 1 end) as late_rows_prev,
                  sum(case when day > d3 and day <= d2 and loaded > d2 then value end) as late_value_prev
           from r join cal c on r.store_id = c.store_id group by 1)
select * from t where late_rows_cur + late_rows_prev > 0
"""

STORES_WITHOUT_COUNTS_SQL = f"""
select r.store_id, cast(count(m.store_id) as int) as counts, max(m.count_date) as last_count
from (select distinct store_id from store_roster) r left join ({counts.MONTHLY_COUNTS_SQL}) m on r.store_id = m.store_id
group by 1 having count(m.store_id) < 3
"""

SALES_WITHOUT_LOSS_STORES_SQL = f"""
select distinct sm.store_id, sm.sales_cur, sm.sales_prev,
       sm.store_id in (select store_id from ({counts.COUNT_CALENDAR_SQL}) c) as counted
from ({marts.STORE_MART_SQL}) sm
where sm.d1 is null and (sm.sales_cur is not null or sm.sales_prev is not null)
"""

_MEASURE_LIST = ", ".join(STORE_MEASURES)

MART_CONSISTENCY_CHECK_SQL = f"""
with st as (select distinct coalesce(l.store_id, s.store_id) as store_id,
                   {", ".join("l." + c for c in rollups.loss_columns())}, {", ".join("s." + c for c in rollups.sales_columns())}
            from ({rollups.LOSS_BY_STORE_SQL}) l full join ({rollups.SALES_BY_STORE_SQL}) s on l.store_id = s.store_id
            where coalesce(l.store_id, s.store_id) in (select store_id from store_roster)),
     pm as (select distinct * from ({marts.PRODUCT_MART_SQL}) x),
     ps as (select store_id, {", ".join(f"sum({c}) as {c}" for c in STORE_MEASURES)} from pm group by store_id),
     su as (unpivot (select store_id, {", ".join(f"cast({c} as varchar) as {c}" for c in STORE_MEASURES)} from st)
            on {_MEASURE_LIST} into name measure value store_value),
     pu as (unpivot (select store_id, {", ".join(f"cast({c} as varchar) as {c}" for c in STORE_MEASURES)} from ps)
            on {_MEASURE_LIST} into name measure value product_sum)
select st_ids.store_id, m.measure, su.store_value, pu.product_sum
from (select distinct store_id from st) st_ids
cross join (select unnest([{", ".join(f"'{c}'" for c in STORE_MEASURES)}]) as measure) m
left join su on su.store_id = st_ids.store_id and su.measure = m.measure
left join pu on pu.store_id = st_ids.store_id and pu.measure = m.measure
where su.store_value is distinct from pu.product_sum
"""
