"""Unknown-loss movements without a unit cost, valued at what the product last cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import event_date, in_period, signed_move_value
from ..rules import RULES, Rules
from . import counts, periods, products

_MONEY = "decimal(38,4)"


def losses_without_cost(moves: DataFrame, calendar: DataFrame, eligible: DataFrame, as_of, rules: Rules = RULES) -> DataFrame:
    """The rows that `loss_base` sums into either period, but that have no unit cost and so no value.

    `current` tells the current period from the previous one. A line delivered twice is there twice.
    """
    rows = periods.lookback_moves(periods.unknown_loss_moves(moves, rules), as_of, rules).where(F.col("unit_cost").isNull())
    day = event_date("occurred_at")
    current = in_period(day, "d2", "d1")
    return (
        rows.join(calendar.select("store_id", *periods.CALENDAR_COLUMNS), "store_id")
        .where(current | in_period(day, "d3", "d2"))
        .join(periods.eligible_ids(eligible), "product_id")
        .select("move_id", "store_id", "product_id", "occurred_at", "move_type", "quantity", current.alias("current"))
    )


def last_known_costs(moves: DataFrame, times: DataFrame) -> DataFrame:
    """What each product last cost at each of `times` (product_id, occurred_at).

    The cost is that of the product's latest movement up to then that has one, in any store and
    of any type; of several at the same time, the one with the largest move_id. Returns
    unit_cost with cost_move_id and cost_at, the movement it came from; times before a
    product's first cost are left out.

    The ledger is reduced to one cost per product and day first. Only the days that hold a time
    asked for are looked at row by row, each product's day by itself, so that a product with a
    large part of all movements is spread over its days.
    """
    day = event_date("occurred_at").alias("day")
    source = F.struct(F.col("occurred_at").alias("cost_at"), F.col("move_id").alias("cost_move_id"), "unit_cost")
    times = times.select("product_id", "occurred_at").distinct()
    days = times.select("product_id", day).distinct()
    valued = moves.where(F.col("unit_cost").isNotNull()).select("product_id", "occurred_at", day, source.alias("source"))
    no_source = F.lit(None).cast(valued.schema["source"].dataType).alias("source")

    wanted = valued.join(days.select("product_id").distinct(), "product_id", "left_semi").select("product_id", "day", "source")
    by_day = wanted.unionByName(days.select("*", no_source)).groupBy("product_id", "day").agg(F.max("source").alias("source"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # The last cost of the days before, as if it were the day's first movement.
    opening = by_day.select("product_id", "day", F.max("source").over(earlier).alias("source")).join(
        days, ["product_id", "day"], "left_semi"
    )
    rows = (
        opening.select("product_id", "day", F.col("day").cast("timestamp_ntz").alias("occurred_at"), "source", F.lit(False).alias("asked"))
        .unionByName(valued.join(days, ["product_id", "day"], "left_semi").withColumn("asked", F.lit(False)))
        .unionByName(times.select("product_id", day, "occurred_at", no_source, F.lit(True).alias("asked")))
    )
    so_far = Window.partitionBy("product_id", "day").orderBy("occurred_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("source", F.max("source").over(so_far))
        .where(F.col("asked") & F.col("source").isNotNull())
        .select("product_id", "occurred_at", "source.unit_cost", "source.cost_move_id", "source.cost_at")
    )


def restated_loss(loss_base: DataFrame, missing: DataFrame, found: DataFrame) -> DataFrame:
    """Each store's loss as summed so far and with the costs that were found.

    `missing` are the rows of `losses_without_cost`, `found` those among them that now have a
    unit_cost. found_rows and unfound_rows count both periods. A sum over nothing is NULL.
    """
    stores = loss_base.groupBy("store_id").agg(*[F.sum(c).cast(_MONEY).alias(c) for c in ("loss_cur", "loss_prev")])
    gaps = missing.groupBy("store_id").agg(F.count("*").alias("gaps"))
    value = signed_move_value()
    added = found.groupBy("store_id").agg(
        F.sum(F.when(F.col("current"), value)).alias("added_cur"),
        F.sum(F.when(~F.col("current"), value)).alias("added_prev"),
        F.count("*").alias("found_rows"),
    )

    def full(period: str):
        loss, more = F.col(f"loss_{period}"), F.col(f"added_{period}")
        return F.when(more.isNull(), loss).otherwise(F.coalesce(loss, F.lit(0)) + more).cast(_MONEY).alias(f"full_loss_{period}")

    found_rows = F.coalesce("found_rows", F.lit(0))
    return stores.join(gaps, "store_id", "left").join(added, "store_id", "left").select(
        "store_id", "loss_cur", "loss_prev", full("cur"), full("prev"),
        found_rows.alias("found_rows"), (F.coalesce("gaps", F.lit(0)) - found_rows).alias("unfound_rows"),
    )


# DuckDB statement of what the restatement returns at the default run date.
MISSING_COST_RESTATEMENT_SQL = f"""
with r as (
  select m.store_id, m.product_id, m.occurred_at, m.quantity, m.unit_cost, starts_with(m.move_type, 'E') as entry,
         row_number() over () as n, m.occurred_at::date > d2 and m.occurred_at::date <= d1 as cur,
         m.occurred_at::date > d3 and m.occurred_at::date <= d2 as prev
  from ({periods.UNKNOWN_LOSS_MOVES_SQL}) m join ({counts.COUNT_CALENDAR_SQL}) c on m.store_id = c.store_id
  where m.occurred_at >= timestamp '2023-01-03 00:00:00'
    and m.product_id in (select product_id from ({products.ELIGIBLE_PRODUCTS_SQL}) e)),
f as (
  select r.n, arg_max(v.unit_cost, (v.occurred_at, v.move_id)) as cost
  from r join stock_moves v on v.product_id = r.product_id and v.occurred_at <= r.occurred_at
  where r.unit_cost is null and v.unit_cost is not null group by r.n),
s as (
  select r.*, case when entry then -1 else 1 end * quantity * unit_cost as value,
         case when entry then -1 else 1 end * quantity * coalesce(unit_cost, cost) as full_value, cost
  from r left join f on r.n = f.n)
select store_id, sum(value) filter (cur) as loss_cur, sum(value) filter (prev) as loss_prev,
       sum(full_value) filter (cur) as full_loss_cur, sum(full_value) filter (prev) as full_loss_prev,
       count(*) filter ((cur or prev) and unit_cost is null and cost is not null) as found_rows,
       count(*) filter ((cur or prev) and unit_cost is null and cost is null) as unfound_rows
from s group by store_id
"""
