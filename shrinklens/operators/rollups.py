"""Segmented roll-ups of the loss and sales bases, per store and per store x product.

Segments overlap (a product can be rx and own brand at once) and do not cover every
product, so each is its own filtered sum next to the total, in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import LOSS_SEGMENTS, PERIODS, RULES, SALES_SEGMENTS, Rules
from . import counts, periods, products


def loss_columns() -> list[str]:
    return [c for p in PERIODS for c in [f"loss_{p}"] + [f"loss_{p}_{s}" for s in LOSS_SEGMENTS]]


def sales_columns() -> list[str]:
    return [c for p in PERIODS for c in [f"sales_{p}"] + [f"sales_{p}_{s}" for s in SALES_SEGMENTS]]


def segment_predicate(segment: str, rules: Rules) -> str:
    if segment == "grt":
        return "move_type IN ({})".format(", ".join(f"'{t}'" for t in rules.grt_move_types))
    return f"`{segment}` = 1"


def segment_sums(measure_prefix: str, segments: tuple[str, ...], rules: Rules = RULES) -> list[Column]:
    """Total and one filtered sum per segment, for both periods, in published order.

    Each is `SUM(CASE WHEN segment THEN measure END)`: NULL when no row of the segment
    has a value. The expressions are generated from the segment list, so they are
    stated as SQL text (one call each into the JVM instead of one per operator).
    """
    out: list[Column] = []
    for period in PERIODS:
        measure = f"{measure_prefix}_{period}"
        out.append(F.sum(measure).alias(measure))
        out.extend(
            F.expr(f"sum(CASE WHEN {segment_predicate(seg, rules)} THEN `{measure}` END)").alias(f"{measure}_{seg}")
            for seg in segments
        )
    return out


def _flagged(base: DataFrame, flags: DataFrame) -> DataFrame:
    return base.join(flags, "product_id")


def loss_by_store(loss_base: DataFrame, flags: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Segmented loss per store for both periods, with the store's count dates."""
    return _flagged(loss_base, flags).groupBy("store_id", "d1", "d2", "d3").agg(*segment_sums("loss", LOSS_SEGMENTS, rules))


def loss_by_product(loss_base: DataFrame, flags: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Segmented loss per store and product, summed over movement types."""
    return _flagged(loss_base, flags).groupBy("store_id", "product_id").agg(*segment_sums("loss", LOSS_SEGMENTS, rules))


def sales_by_store(sales_base: DataFrame, flags: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Segmented sales per store for both periods (no grt segment)."""
    return _flagged(sales_base, flags).groupBy("store_id").agg(*segment_sums("sales", SALES_SEGMENTS, rules))


def sales_by_product(sales_base: DataFrame, flags: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Segmented sales per store and product."""
    return _flagged(sales_base, flags).groupBy("store_id", "product_id").agg(*segment_sums("sales", SALES_SEGMENTS, rules))


# DuckDB statements stating what the roll-ups return at the default run date.
LOSS_BASE_SQL = f"""
with cal as ({counts.COUNT_CALENDAR_SQL}),
     elig as ({products.ELIGIBLE_PRODUCTS_SQL}),
     rows_ as (
       select m.store_id, m.product_id, m.move_type, cast(m.occurred_at as date) as day,
              {periods.SIGNED_VALUE_SQL} as value
       from stock_moves m
       where {periods.UNKNOWN_LOSS_PREDICATE_SQL} and m.occurred_at >= timestamp '2023-01-03 00:00:00')
select r.store_id, r.product_id, r.move_type, c.d1, c.d2, c.d3,
       sum(case when r.day > c.d2 and r.day <= c.d1 then r.value end) as loss_cur,
       sum(case when r.day > c.d3 and r.day <= c.d2 then r.value end) as loss_prev
from rows_ r join cal c on r.store_id = c.store_id join elig e on r.product_id = e.product_id
group by 1, 2, 3, 4, 5, 6
"""

SALES_BASE_SQL = f"""
with cal as ({counts.COUNT_CALENDAR_SQL}),
     elig as ({products.ELIGIBLE_PRODUCTS_SQL})
select s.store_id, s.product_id, c.d1, c.d2, c.d3,
       sum(case when cast(s.occurred_at as date) > c.d2 and cast(s.occurred_at as date) <= c.d1 then s.amount end) as sales_cur,
       sum(case when cast(s.occurred_at as date) > c.d3 and cast(s.occurred_at as date) <= c.d2 then s.amount end) as sales_prev
from sales_ledger s join cal c on s.store_id = c.store_id join elig e on s.product_id = e.product_id
where s.occurred_at >= timestamp '2023-01-03 00:00:00'
group by 1, 2, 3, 4, 5
"""


def _segment_sums_sql(prefix: str, segments: tuple[str, ...]) -> str:
    parts = []
    for period in PERIODS:
        m = f"{prefix}_{period}"
        parts.append(f"sum(b.{m}) as {m}")
        for seg in segments:
            pred = "b.move_type in ('EO', 'SO')" if seg == "grt" else f"f.{seg} = 1"
            parts.append(f"sum(case when {pred} then b.{m} end) as {m}_{seg}")
    return ",\n       ".join(parts)


LOSS_BY_STORE_SQL = f"""
with b as ({LOSS_BASE_SQL}), f as ({products.PRODUCT_FLAGS_SQL})
select b.store_id, b.d1, b.d2, b.d3,
       {_segment_sums_sql('loss', LOSS_SEGMENTS)}
from b join f on b.product_id = f.product_id
group by b.store_id, b.d1, b.d2, b.d3
"""

LOSS_BY_PRODUCT_SQL = f"""
with b as ({LOSS_BASE_SQL}), f as ({products.PRODUCT_FLAGS_SQL})
select b.store_id, b.product_id,
       {_segment_sums_sql('loss', LOSS_SEGMENTS)}
from b join f on b.product_id = f.product_id
group by b.store_id, b.product_id
"""

SALES_BY_STORE_SQL = f"""
with b as ({SALES_BASE_SQL}), f as ({products.PRODUCT_FLAGS_SQL})
select b.store_id,
       {_segment_sums_sql('sales', SALES_SEGMENTS)}
from b join f on b.product_id = f.product_id
group by b.store_id
"""

SALES_BY_PRODUCT_SQL = f"""
with b as ({SALES_BASE_SQL}), f as ({products.PRODUCT_FLAGS_SQL})
select b.store_id, b.product_id,
       {_segment_sums_sql('sales', SALES_SEGMENTS)}
from b join f on b.product_id = f.product_id
group by b.store_id, b.product_id
"""
