"""The two published marts: one row per store, and one per store x product.

Store mart: the full outer join of the store roll-ups, every ratio, and the roster
and security attributes. The roster is an inner join, so it also decides which stores
are published; each roster row of a store gives a row, times each security row.
Product mart: the full outer join of the product roll-ups, gated by the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..rules import RULES, Rules
from . import metrics, rollups

ROSTER_COLUMNS = ("state", "city", "director", "regional_group", "supervisor", "coordinator")
SECURITY_COLUMNS = ("antitheft_gates", "prevention_agent", "roving_guard", "prevention_inspector")
DATE_COLUMNS = ("d1", "d2", "d3")

# The published (narrow) store mart columns; the stored mart carries all of FULL_STORE_MART_COLUMNS.
STORE_MART_COLUMNS: tuple[str, ...] = (
    "store_id", *DATE_COLUMNS, *ROSTER_COLUMNS, *SECURITY_COLUMNS,
    "loss_cur", "loss_prev", "sales_cur", "sales_prev", "severity",
)


def full_store_mart_columns() -> tuple[str, ...]:
    return (
        "store_id", *DATE_COLUMNS, *ROSTER_COLUMNS, *SECURITY_COLUMNS,
        *rollups.loss_columns(), *rollups.sales_columns(),
        *metrics.share_columns(), *metrics.index_columns(),
        "severity", "daily_loss_cur", "daily_loss_prev",
    )


def product_mart_columns() -> tuple[str, ...]:
    return ("store_id", "product_id", *rollups.loss_columns(), *rollups.sales_columns())


FULL_STORE_MART_COLUMNS = full_store_mart_columns()
PRODUCT_MART_COLUMNS = product_mart_columns()


def store_report(loss_by_store: DataFrame, sales_by_store: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Store roll-ups side by side with every ratio; dates come from the loss side only."""
    joined = metrics.loss_and_sales_by_store(loss_by_store, sales_by_store)
    return joined.select(
        "store_id", *DATE_COLUMNS,
        *rollups.loss_columns(), *rollups.sales_columns(),
        *metrics.share_exprs(), *metrics.index_exprs(),
        metrics.severity_expr(rules), *metrics.daily_loss_exprs(),
    )


def store_mart_full(
    loss_by_store: DataFrame,
    sales_by_store: DataFrame,
    roster: DataFrame,
    security: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """All 67 store-mart columns. Roster and security are store-sized dimensions; the
    planner broadcasts them when their measured size is under its threshold."""
    report = store_report(loss_by_store, sales_by_store, rules)
    return (
        report.join(roster.select("store_id", *ROSTER_COLUMNS), "store_id")
        .join(security.select("store_id", *SECURITY_COLUMNS), "store_id", "left")
        .select(*FULL_STORE_MART_COLUMNS)
    )


def narrow_store_mart(full_mart: DataFrame) -> DataFrame:
    return full_mart.select(*STORE_MART_COLUMNS)


def product_mart(loss_by_product: DataFrame, sales_by_product: DataFrame, roster: DataFrame) -> DataFrame:
    """Loss beside sales per store and product, once per roster row of the store."""
    return (
        loss_by_product.join(sales_by_product, ["store_id", "product_id"], "full")
        .join(roster.select("store_id"), "store_id")
        .select(*PRODUCT_MART_COLUMNS)
    )


# DuckDB statements stating what the marts and the store ratios return at the default run date.
def _share_sql() -> str:
    return ", ".join(
        f"l.loss_{p}_{s} / nullif(l.loss_{p}, 0) as share_{p}_{s}" for p in ("cur", "prev") for s in
        ("rx", "floor", "controlled_cold", "direct", "grt", "own_brand")
    )


def _index_sql() -> str:
    parts = []
    for p in ("cur", "prev"):
        parts.append(f"l.loss_{p} / nullif(s.sales_{p}, 0) as index_{p}")
        parts.extend(
            f"l.loss_{p}_{seg} / nullif(s.sales_{p}, 0) as index_{p}_{seg}"
            for seg in ("rx", "floor", "controlled_cold", "direct", "own_brand")
        )
    return ", ".join(parts)


SEVERITY_SQL = """
case when l.loss_cur is null or s.sales_cur is null or s.sales_cur = 0 then null
     when (s.sales_cur > 0 and l.loss_cur * 100 > 0.70 * s.sales_cur)
       or (s.sales_cur < 0 and l.loss_cur * 100 < 0.70 * s.sales_cur) then 'Extrema'
     when (s.sales_cur > 0 and l.loss_cur * 100 > 0.40 * s.sales_cur)
       or (s.sales_cur < 0 and l.loss_cur * 100 < 0.40 * s.sales_cur) then 'Alta'
     when (s.sales_cur > 0 and l.loss_cur * 100 > 0.30 * s.sales_cur)
       or (s.sales_cur < 0 and l.loss_cur * 100 < 0.30 * s.sales_cur) then 'Media'
     when (s.sales_cur > 0 and l.loss_cur * 100 < 0.30 * s.sales_cur)
       or (s.sales_cur < 0 and l.loss_cur * 100 > 0.30 * s.sales_cur) then 'Baixa'
end"""

STORE_SEGMENT_SHARES_SQL = f"select l.store_id, {_share_sql()} from ({rollups.LOSS_BY_STORE_SQL}) l"

STORE_LOSS_INDEX_SQL = f"""
select coalesce(l.store_id, s.store_id) as store_id, {_index_sql()}
from ({rollups.LOSS_BY_STORE_SQL}) l full join ({rollups.SALES_BY_STORE_SQL}) s on l.store_id = s.store_id
"""

STORE_SEVERITY_SQL = f"""
select coalesce(l.store_id, s.store_id) as store_id, l.loss_cur, s.sales_cur, {SEVERITY_SQL} as severity
from ({rollups.LOSS_BY_STORE_SQL}) l full join ({rollups.SALES_BY_STORE_SQL}) s on l.store_id = s.store_id
"""

STORE_DAILY_LOSS_SQL = f"""
select l.store_id, l.d1, l.d2, l.d3,
       l.loss_cur / nullif(l.d1 - l.d2, 0) as daily_loss_cur,
       l.loss_prev / nullif(l.d2 - l.d3, 0) as daily_loss_prev
from ({rollups.LOSS_BY_STORE_SQL}) l
"""

STORE_MART_SQL = f"""
select coalesce(l.store_id, s.store_id) as store_id, l.d1, l.d2, l.d3,
       r.state, r.city, r.director, r.regional_group, r.supervisor, r.coordinator,
       x.antitheft_gates, x.prevention_agent, x.roving_guard, x.prevention_inspector,
       l.loss_cur, l.loss_prev, s.sales_cur, s.sales_prev, {SEVERITY_SQL} as severity
from ({rollups.LOSS_BY_STORE_SQL}) l full join ({rollups.SALES_BY_STORE_SQL}) s on l.store_id = s.store_id
join store_roster r on r.store_id = coalesce(l.store_id, s.store_id)
left join store_security x on x.store_id = coalesce(l.store_id, s.store_id)
"""

_PRODUCT_MEASURES = ", ".join(
    [f"l.{c}" for c in rollups.loss_columns()] + [f"s.{c}" for c in rollups.sales_columns()]
)

PRODUCT_MART_SQL = f"""
select coalesce(l.store_id, s.store_id) as store_id, coalesce(l.product_id, s.product_id) as product_id,
       {_PRODUCT_MEASURES}
from ({rollups.LOSS_BY_PRODUCT_SQL}) l
full join ({rollups.SALES_BY_PRODUCT_SQL}) s on l.store_id = s.store_id and l.product_id = s.product_id
join store_roster r on r.store_id = coalesce(l.store_id, s.store_id)
"""
