"""The store mart as each past run date would have published it, from one pass over each ledger.

Two times matter: when a movement happened and when the ledger got it. Each ledger is first
reduced to sums per store, day and the first run date that knew the rows. Everything else
works on these few rows, for all run dates at once.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import at_or_after, event_date, month_start, period_sum, signed_move_value
from ..rules import RULES, Rules, as_date, lookback_start
from .counts import is_count_marker
from .metrics import severity_expr
from .periods import eligible_ids, is_unknown_loss

HISTORY_COLUMNS = ("run_date", "store_id", "d1", "d2", "d3", "loss_cur", "loss_prev", "sales_cur", "sales_prev", "severity")


def month_ends(as_of, months: int) -> list[dt.date]:
    """The last days of the latest `months` calendar months that ended on or before `as_of`, oldest first."""
    day = as_date(as_of) + dt.timedelta(days=1)
    ends = []
    for back in range(1, months + 1):
        year, month = divmod(day.year * 12 + day.month - 1 - back, 12)
        ends.append(dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1]))
    return ends[::-1]


def _known_from(run_dates: list[dt.date]) -> Column:
    """The first run date on which a row had been loaded; NULL if none had it."""
    loaded = event_date("loaded_at")
    found = F.when(F.lit(False), F.lit(None).cast("date"))
    for day in run_dates:
        found = found.when(loaded <= F.lit(day), F.lit(day))
    return found


def known_days(
    ledger: DataFrame, eligible: DataFrame, run_dates: list[dt.date], value: Column, counts: Column, marks: Column, rules: Rules = RULES
) -> DataFrame:
    """A ledger reduced to store_id, day, known_from, value, counted and marked, in one pass.

    `value` is summed over the rows of eligible products for which `counts` holds; `counted` tells
    whether there are any, and `marked` whether `marks` holds for a row of any product.
    """
    since = at_or_after("occurred_at", lookback_start(min(run_dates), rules))
    rows = ledger.where(since & (counts | marks)).select(
        "store_id", "product_id", event_date("occurred_at").alias("day"), _known_from(sorted(run_dates)).alias("known_from"),
        value.alias("value"), F.coalesce(counts, F.lit(False)).alias("counts"), F.coalesce(marks, F.lit(False)).alias("marks"),
    )
    flagged = rows.where("known_from is not null").join(eligible_ids(eligible).withColumn("eligible", F.lit(True)), "product_id", "left")
    counted = F.col("counts") & F.col("eligible").isNotNull()
    return flagged.groupBy("store_id", "day", "known_from").agg(
        F.sum(F.when(counted, F.col("value"))).alias("value"), F.bool_or(counted).alias("counted"), F.bool_or("marks").alias("marked")
    )


def known_loss(moves: DataFrame, eligible: DataFrame, run_dates: list[dt.date], rules: Rules = RULES) -> DataFrame:
    """`known_days` of the stock movements: unknown loss, and the days with count markers."""
    return known_days(moves, eligible, run_dates, signed_move_value(), is_unknown_loss(rules), is_count_marker(rules), rules)


def known_sales(sales: DataFrame, eligible: DataFrame, run_dates: list[dt.date], rules: Rules = RULES) -> DataFrame:
    """`known_days` of the sales ledger."""
    return known_days(sales, eligible, run_dates, F.col("amount"), F.lit(True), F.lit(False), rules)


def store_mart_history(
    loss_days: DataFrame, sales_days: DataFrame, roster: DataFrame, run_dates: list[dt.date], rules: Rules = RULES
) -> DataFrame:
    """One row per run date and store of that day's store mart: dates, loss, sales and severity.

    Takes the results of `known_loss` and `known_sales`. A run date sees only rows loaded by
    the end of that day. Repeated ledger rows count each time; repeated roster rows don't.
    """
    runs = roster.sparkSession.createDataFrame([(day, lookback_start(day, rules)) for day in run_dates], "run_date date, since date")

    def seen(days: DataFrame) -> DataFrame:
        """Each day once for every run date that knew of it and looks back so far."""
        return days.join(F.broadcast(runs), (F.col("run_date") >= F.col("known_from")) & (F.col("day") >= F.col("since")))

    monthly = seen(loss_days.where("marked")).groupBy("run_date", "store_id", month_start("day").alias("month")).agg(F.max("day").alias("day"))
    latest = Window.partitionBy("run_date", "store_id").orderBy(F.desc("day"))
    dates = [F.max(F.when(F.col("place") == i, F.col("day"))).alias(f"d{i}") for i in range(1, rules.counts_kept + 1)]
    counted = monthly.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= rules.counts_kept)
    counted = counted.groupBy("run_date", "store_id").agg(*dates)

    def by_period(days: DataFrame, name: str, kind: str) -> DataFrame:
        rows = seen(days.where("counted")).join(counted, ["run_date", "store_id"])
        cur, prev = period_sum(F.col("value"), "day", "d2", "d1"), period_sum(F.col("value"), "day", "d3", "d2")
        return rows.groupBy("run_date", "store_id", "d1", "d2", "d3").agg(cur.cast(kind).alias(f"{name}_cur"), prev.cast(kind).alias(f"{name}_prev"))

    loss = by_period(loss_days, "loss", "decimal(38,4)")
    sold = by_period(sales_days, "sales", "decimal(38,2)").drop("d1", "d2", "d3")
    joined = loss.join(sold, ["run_date", "store_id"], "full").join(roster.select("store_id").distinct(), "store_id", "left_semi")
    return joined.withColumn("severity", severity_expr(rules)).select(*HISTORY_COLUMNS)
