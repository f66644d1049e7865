"""Analytic reports over the bases and the marts.

Reports over the marts work on store- or store x product-grain tables. Reports that go
back to the ledgers reduce them by key first (map-side partial aggregation), join the
product master on the reduced rows, and only then roll up further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import derived_category_key, event_date, month_start, safe_divide, signed_move_value
from ..rules import RULES, Rules
from . import counts, marts, periods, products, rollups
from .counts import count_markers


def _sum_or_null(c: str):
    return F.sum(c).alias(c)


def loss_by_move_type(loss_base: DataFrame) -> DataFrame:
    """Loss per store and movement type. The base holds one row per (store, product,
    type), so counting its rows counts distinct products."""
    return loss_base.groupBy("store_id", "move_type").agg(
        F.count("product_id").alias("products"), _sum_or_null("loss_cur"), _sum_or_null("loss_prev")
    )


def _loss_and_sales_rows(loss_base: DataFrame, sales_base: DataFrame, keys: list[str]) -> DataFrame:
    loss = loss_base.groupBy(*keys).agg(
        F.sum("loss_cur").alias("loss_cur"), F.sum("loss_prev").alias("loss_prev")
    )
    sales = sales_base.groupBy(*keys).agg(
        F.sum("sales_cur").alias("sales_cur"), F.sum("sales_prev").alias("sales_prev")
    )
    return loss.join(sales, keys, "full")


def loss_by_category_level2(loss_base: DataFrame, sales_base: DataFrame, level2: DataFrame) -> DataFrame:
    """Loss and sales per store and level-2 category (NULL node for products without one)."""
    per_product = _loss_and_sales_rows(loss_base, sales_base, ["store_id", "product_id"])
    return (
        per_product.join(level2.select("product_id", "level2_code", "level2_name"), "product_id", "left")
        .groupBy("store_id", "level2_code", "level2_name")
        .agg(*[_sum_or_null(c) for c in ("loss_cur", "loss_prev", "sales_cur", "sales_prev")])
    )


def regional_loss_rollup(store_mart_full: DataFrame) -> DataFrame:
    """Loss and sales up the management hierarchy: supervisor, regional group, director, chain."""
    levels = F.grouping_id("director", "regional_group", "supervisor")
    rolled = store_mart_full.rollup("director", "regional_group", "supervisor").agg(
        levels.alias("gid"),
        F.count_distinct("store_id").alias("stores"),
        *[_sum_or_null(c) for c in ("loss_cur", "loss_prev", "sales_cur", "sales_prev")],
    )
    level = (
        F.when(F.col("gid") == 0, "supervisor")
        .when(F.col("gid") == 1, "regional_group")
        .when(F.col("gid") == 3, "director")
        .otherwise("chain")
    )
    return rolled.select(
        level.alias("level"),
        "director",
        "regional_group",
        "supervisor",
        "stores",
        "loss_cur",
        "loss_prev",
        "sales_cur",
        "sales_prev",
        safe_divide("loss_cur", "sales_cur").alias("index_cur"),
    )


def severity_by_region(store_mart: DataFrame) -> DataFrame:
    """Number of stores per regional group and severity band."""
    return store_mart.groupBy("regional_group", "severity").agg(F.count_distinct("store_id").alias("stores"))


def top_loss_products_per_store(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest current loss in each store.

    The rank filter lets Spark keep only the top k per store in each task before the
    shuffle, so a store with a very large assortment does not land whole in one task.
    """
    order = Window.partitionBy("store_id").orderBy(F.col("loss_cur").desc(), F.col("product_id").asc())
    return (
        product_mart.select("store_id", "product_id", "loss_cur", "sales_cur")
        .distinct()
        .where(F.col("loss_cur").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("store_id", "rank", "product_id", "loss_cur", "sales_cur")
    )


def top_loss_stores(store_mart_full: DataFrame, k: int = 20) -> DataFrame:
    """The k stores with the highest current loss-to-sales index."""
    top = (
        store_mart_full.select("store_id", "loss_cur", "sales_cur", "index_cur", "severity")
        .distinct()
        .where(F.col("index_cur").isNotNull())
        .orderBy(F.col("index_cur").desc(), F.col("store_id").asc())
        .limit(k)
    )
    # At most k rows remain, so ranking them in one partition is free.
    order = Window.orderBy(F.col("index_cur").desc(), F.col("store_id").asc())
    return top.withColumn("rank", F.row_number().over(order)).select(
        "rank", "store_id", "loss_cur", "sales_cur", "index_cur", "severity"
    )


def loss_trend_by_store(store_mart_full: DataFrame) -> DataFrame:
    """Change of daily loss from the previous period to the current one, decided exactly.

    daily_cur - daily_prev = (loss_cur * days_prev - loss_prev * days_cur) / (days_cur * days_prev);
    the sign of the exact decimal numerator decides the trend.
    """
    days_cur = F.datediff("d1", "d2")
    days_prev = F.datediff("d2", "d3")
    numerator = F.col("loss_cur") * days_prev - F.col("loss_prev") * days_cur
    change = numerator.cast("double") / (days_cur * days_prev).cast("double")
    trend = F.when(numerator > 0, "up").when(numerator < 0, "down").when(numerator == 0, "flat")
    stores = store_mart_full.select(
        "store_id", "d1", "d2", "d3", "loss_cur", "loss_prev", "daily_loss_cur", "daily_loss_prev"
    ).distinct()
    return stores.select(
        "store_id", "d1", "d2", "d3", "daily_loss_cur", "daily_loss_prev",
        change.alias("daily_change"), trend.alias("trend"),
    )


def count_periods(monthly: DataFrame) -> DataFrame:
    """Every pair of consecutive count dates per store: period_start < period_end."""
    order = Window.partitionBy("store_id").orderBy("count_date")
    return (
        monthly.select("store_id", "count_date", F.lag("count_date").over(order).alias("period_start"))
        .where(F.col("period_start").isNotNull())
        .select("store_id", "period_start", F.col("count_date").alias("period_end"))
    )


def _period_days(periods_df: DataFrame) -> DataFrame:
    """Each period expanded to its days (start exclusive, end inclusive): an equi-join key."""
    return periods_df.select(
        "store_id",
        "period_end",
        F.explode(F.sequence(F.date_add("period_start", 1), F.col("period_end"))).alias("day"),
    )


def _daily(ledger: DataFrame, eligible: DataFrame, measure, name: str) -> DataFrame:
    """Per (store, day) sums of eligible products.

    The eligible ids are joined first, by broadcast if they are few, so that no product
    key is shuffled.
    """
    return (
        ledger.join(periods.eligible_ids(eligible), "product_id")
        .groupBy("store_id", event_date("occurred_at").alias("day"))
        .agg(F.sum(measure).alias(name))
    )


def period_loss_all_counts(
    moves: DataFrame, sales: DataFrame, eligible: DataFrame, monthly: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Loss and sales for every period between consecutive counts in the look-back."""
    spans = count_periods(monthly)
    days = _period_days(spans)
    loss = _daily(periods.unknown_loss_moves(moves, rules), eligible, signed_move_value(), "loss")
    sale = _daily(sales, eligible, F.col("amount"), "sales")
    loss_p = loss.join(days, ["store_id", "day"]).groupBy("store_id", "period_end").agg(F.sum("loss").alias("loss"))
    sale_p = sale.join(days, ["store_id", "day"]).groupBy("store_id", "period_end").agg(F.sum("sales").alias("sales"))
    return (
        spans.join(loss_p, ["store_id", "period_end"], "left")
        .join(sale_p, ["store_id", "period_end"], "left")
        .select(
            "store_id",
            "period_start",
            "period_end",
            F.datediff("period_end", "period_start").alias("days"),
            "loss",
            "sales",
        )
    )


def count_adjustment_summary(moves: DataFrame, monthly: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Size of each monthly count: marker rows, distinct products, net and shortage value."""
    value = signed_move_value()
    markers = count_markers(moves, rules).select(
        "store_id", "product_id", event_date("occurred_at").alias("count_date"), value.alias("value")
    )
    per_product = markers.join(monthly.select("store_id", "count_date"), ["store_id", "count_date"], "left_semi").groupBy(
        "store_id", "count_date", "product_id"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value").alias("net"),
        F.sum(F.when(F.col("value") > 0, F.col("value"))).alias("shortage"),
    )
    return per_product.groupBy("store_id", "count_date").agg(
        F.sum("rows").cast("bigint").alias("marker_rows"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.sum("net").alias("net_value"),
        F.sum("shortage").alias("shortage_value"),
    )


SECURITY_COLUMNS = ("antitheft_gates", "prevention_agent", "roving_guard", "prevention_inspector")


def security_profile_loss(store_mart: DataFrame) -> DataFrame:
    """Current loss and sales by combination of normalised security measures."""
    normalised = [F.upper(F.trim(c)).alias(c) for c in SECURITY_COLUMNS]
    pairs = store_mart.select("store_id", *normalised, "loss_cur", "sales_cur").distinct()
    return pairs.groupBy(*SECURITY_COLUMNS).agg(
        F.count_distinct("store_id").alias("stores"),
        _sum_or_null("loss_cur"),
        _sum_or_null("sales_cur"),
    ).withColumn("index_cur", safe_divide("loss_cur", "sales_cur"))


def category_rollup_all_levels(
    loss_base: DataFrame, sales_base: DataFrame, products: DataFrame, categories: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Chain-wide loss and sales at category levels one, two and three."""
    per_product = _loss_and_sales_rows(loss_base, sales_base, ["product_id"])
    nodes = F.array(
        F.struct(F.lit(1).alias("level"), derived_category_key("category_code", rules.level1_prefix_length, rules.level1_suffix).alias("category_code")),
        F.struct(F.lit(2).alias("level"), derived_category_key("category_code", rules.level2_prefix_length, rules.level2_suffix).alias("category_code")),
        F.struct(F.lit(3).alias("level"), derived_category_key("category_code", rules.level3_prefix_length, rules.level3_suffix).alias("category_code")),
    )
    measures = ("loss_cur", "loss_prev", "sales_cur", "sales_prev")
    rolled = (
        per_product.join(products.select("product_id", "category_code"), "product_id")
        .select(F.explode(nodes).alias("node"), *measures)
        .groupBy("node.level", "node.category_code")
        .agg(*[_sum_or_null(c) for c in measures])
    )
    return rolled.join(F.broadcast(categories.select("category_code", "category_name")), "category_code", "left").select(
        "level", "category_code", "category_name", *measures
    )


def monthly_loss_and_sales(moves: DataFrame, sales: DataFrame, eligible: DataFrame, as_of, rules: Rules = RULES) -> DataFrame:
    """Loss and sales per store and calendar month over the look-back."""

    def monthly(ledger: DataFrame, measure, name: str) -> DataFrame:
        return (
            ledger.join(periods.eligible_ids(eligible), "product_id")
            .groupBy("store_id", month_start(event_date("occurred_at")).alias("month"))
            .agg(F.sum(measure).alias(name))
        )

    loss = monthly(periods.lookback_moves(periods.unknown_loss_moves(moves, rules), as_of, rules), signed_move_value(), "loss")
    sale = monthly(periods.lookback_moves(sales, as_of, rules), F.col("amount"), "sales")
    return loss.join(sale, ["store_id", "month"], "full").select("store_id", "month", "loss", "sales")



# DuckDB statements stating what the reports return at the default run date 2025-01-03.

LOSS_BY_MOVE_TYPE_SQL = f"""
select store_id, move_type, count(distinct product_id) as products,
       sum(loss_cur) as loss_cur, sum(loss_prev) as loss_prev
from ({rollups.LOSS_BASE_SQL}) b group by 1, 2
"""

_BASE_ROWS_SQL = f"""
select store_id, product_id, loss_cur, loss_prev,
       cast(null as decimal(38, 2)) as sales_cur, cast(null as decimal(38, 2)) as sales_prev
from ({rollups.LOSS_BASE_SQL}) lb
union all
select store_id, product_id, cast(null as decimal(38, 4)), cast(null as decimal(38, 4)), sales_cur, sales_prev
from ({rollups.SALES_BASE_SQL}) sb
"""

LOSS_BY_CATEGORY_LEVEL2_SQL = f"""
select r.store_id, l2.level2_code, l2.level2_name,
       sum(r.loss_cur) as loss_cur, sum(r.loss_prev) as loss_prev,
       sum(r.sales_cur) as sales_cur, sum(r.sales_prev) as sales_prev
from ({_BASE_ROWS_SQL}) r left join ({products.CATEGORY_LEVEL2_SQL}) l2 on r.product_id = l2.product_id
group by 1, 2, 3
"""

REGIONAL_LOSS_ROLLUP_SQL = f"""
select case grouping(director, regional_group, supervisor)
         when 0 then 'supervisor' when 1 then 'regional_group' when 3 then 'director' else 'chain' end as level,
       director, regional_group, supervisor, count(distinct store_id) as stores,
       sum(loss_cur) as loss_cur, sum(loss_prev) as loss_prev, sum(sales_cur) as sales_cur, sum(sales_prev) as sales_prev,
       sum(loss_cur) / nullif(sum(sales_cur), 0) as index_cur
from ({marts.STORE_MART_SQL}) sm
group by rollup (director, regional_group, supervisor)
"""

SEVERITY_BY_REGION_SQL = f"""
select regional_group, severity, count(distinct store_id) as stores from ({marts.STORE_MART_SQL}) sm group by 1, 2
"""

TOP_LOSS_PRODUCTS_PER_STORE_SQL = f"""
with pm as (select distinct store_id, product_id, loss_cur, sales_cur from ({marts.PRODUCT_MART_SQL}) x
            where loss_cur is not null),
     ranked as (select *, row_number() over (partition by store_id order by loss_cur desc, product_id) as rank from pm)
select store_id, cast(rank as int) as rank, product_id, loss_cur, sales_cur from ranked where rank <= 10
"""

TOP_LOSS_STORES_SQL = f"""
with sm as (select distinct s.store_id, s.loss_cur, s.sales_cur, i.index_cur, s.severity
            from ({marts.STORE_MART_SQL}) s join ({marts.STORE_LOSS_INDEX_SQL}) i on s.store_id = i.store_id
            where i.index_cur is not null),
     ranked as (select *, row_number() over (order by index_cur desc, store_id) as rank from sm)
select cast(rank as int) as rank, store_id, loss_cur, sales_cur, index_cur, severity from ranked where rank <= 20
"""

LOSS_TREND_BY_STORE_SQL = f"""
with sm as (select distinct store_id, d1, d2, d3, loss_cur, loss_prev from ({marts.STORE_MART_SQL}) x),
     t as (select *, loss_cur * (d2 - d3) - loss_prev * (d1 - d2) as num, (d1 - d2) * (d2 - d3) as den from sm)
select store_id, d1, d2, d3,
       loss_cur / nullif(d1 - d2, 0) as daily_loss_cur, loss_prev / nullif(d2 - d3, 0) as daily_loss_prev,
       cast(num as double) / den as daily_change,
       case when num > 0 then 'up' when num < 0 then 'down' when num = 0 then 'flat' end as trend
from t
"""

_ELIGIBLE_IDS_SQL = f"select product_id from ({products.ELIGIBLE_PRODUCTS_SQL}) e"

PERIOD_LOSS_ALL_COUNTS_SQL = f"""
with mc as ({counts.MONTHLY_COUNTS_SQL}),
     p as (select store_id, lag(count_date) over (partition by store_id order by count_date) as period_start,
                  count_date as period_end from mc),
     l as (select store_id, cast(occurred_at as date) as day, 
                  case when starts_with(move_type, 'E') then -(quantity * unit_cost) else quantity * unit_cost end as value
           from stock_moves
           where regexp_matches(move_type, '^.[AO96]$') and document is not null
             and not contains(document, 'INVT.INI.EF') and loss_reason is null
             and product_id in ({_ELIGIBLE_IDS_SQL})),
     s as (select store_id, cast(occurred_at as date) as day, amount from sales_ledger
           where product_id in ({_ELIGIBLE_IDS_SQL}))
select p.store_id, p.period_start, p.period_end, cast(p.period_end - p.period_start as int) as days,
       (select sum(value) from l where l.store_id = p.store_id and l.day > p.period_start and l.day <= p.period_end) as loss,
       (select sum(amount) from s where s.store_id = p.store_id and s.day > p.period_start and s.day <= p.period_end) as sales
from p where p.period_start is not null
"""

COUNT_ADJUSTMENT_SUMMARY_SQL = f"""
with mc as ({counts.MONTHLY_COUNTS_SQL}),
     k as (select store_id, product_id, cast(occurred_at as date) as day,
                  case when starts_with(move_type, 'E') then -(quantity * unit_cost) else quantity * unit_cost end as value
           from stock_moves where {counts.MARKER_PREDICATE_SQL})
select mc.store_id, mc.count_date, count(*) as marker_rows, count(distinct k.product_id) as products,
       sum(k.value) as net_value, sum(case when k.value > 0 then k.value end) as shortage_value
from mc join k on k.store_id = mc.store_id and k.day = mc.count_date
group by 1, 2
"""

SECURITY_PROFILE_LOSS_SQL = f"""
with sm as (select distinct store_id, upper(trim(antitheft_gates)) as antitheft_gates,
                   upper(trim(prevention_agent)) as prevention_agent, upper(trim(roving_guard)) as roving_guard,
                   upper(trim(prevention_inspector)) as prevention_inspector, loss_cur, sales_cur
            from ({marts.STORE_MART_SQL}) x)
select antitheft_gates, prevention_agent, roving_guard, prevention_inspector, count(distinct store_id) as stores,
       sum(loss_cur) as loss_cur, sum(sales_cur) as sales_cur, sum(loss_cur) / nullif(sum(sales_cur), 0) as index_cur
from sm group by 1, 2, 3, 4
"""

CATEGORY_ROLLUP_ALL_LEVELS_SQL = f"""
with r as ({_BASE_ROWS_SQL}),
     pr as (select r.*, p.category_code as code from r join products p on r.product_id = p.product_id),
     nodes as (
       select 1 as level, substr(code, 1, 1) || '.000.000.00.00.00.00.00' as category_code, loss_cur, loss_prev, sales_cur, sales_prev from pr
       union all
       select 2, substr(code, 1, 5) || '.000.00.00.00.00.00', loss_cur, loss_prev, sales_cur, sales_prev from pr
       union all
       select 3, substr(code, 1, 9) || '.00.00.00.00.00', loss_cur, loss_prev, sales_cur, sales_prev from pr)
select n.level, n.category_code, c.category_name,
       sum(n.loss_cur) as loss_cur, sum(n.loss_prev) as loss_prev, sum(n.sales_cur) as sales_cur, sum(n.sales_prev) as sales_prev
from nodes n left join categories c on c.category_code = n.category_code
group by 1, 2, 3
"""

MONTHLY_LOSS_AND_SALES_SQL = f"""
with l as (select store_id, cast(date_trunc('month', occurred_at) as date) as month,
                  sum(case when starts_with(move_type, 'E') then -(quantity * unit_cost) else quantity * unit_cost end) as loss
           from stock_moves
           where regexp_matches(move_type, '^.[AO96]$') and document is not null
             and not contains(document, 'INVT.INI.EF') and loss_reason is null
             and occurred_at >= timestamp '2023-01-03 00:00:00' and product_id in ({_ELIGIBLE_IDS_SQL})
           group by 1, 2),
     s as (select store_id, cast(date_trunc('month', occurred_at) as date) as month, sum(amount) as sales
           from sales_ledger
           where occurred_at >= timestamp '2023-01-03 00:00:00' and product_id in ({_ELIGIBLE_IDS_SQL})
           group by 1, 2)
select coalesce(l.store_id, s.store_id) as store_id, coalesce(l.month, s.month) as month, l.loss, s.sales
from l full join s on l.store_id = s.store_id and l.month = s.month
"""
