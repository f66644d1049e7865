"""Column expressions shared by the shrinkage jobs.

All of them are built from `pyspark.sql.functions`, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from ..rules import RULES, Rules


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_midnight(day: dt.date) -> Column:
    """Midnight of `day` as a zone-free timestamp literal (folds to a constant)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast(TimestampNTZType())


def at_or_after(ts, day: dt.date) -> Column:
    """Event time on or after midnight of `day`; a plain literal bound, pushed to the scan."""
    return col(ts) >= ntz_midnight(day)


def event_date(ts="occurred_at") -> Column:
    return F.to_date(col(ts))


def month_start(day) -> Column:
    """First day of the calendar month of a date, as a date."""
    return F.trunc(col(day), "month")


def signed_move_value(move_type="move_type", quantity="quantity", unit_cost="unit_cost") -> Column:
    """Quantity times unit cost, negative for entries (type starting with 'E').

    A NULL type keeps the value positive; a NULL quantity or cost gives NULL. The
    product is exact decimal arithmetic; the sign flip happens on the decimal, so an
    extreme integer quantity cannot overflow.
    """
    value = col(quantity) * col(unit_cost)
    is_entry = F.substring(col(move_type), 1, 1) == F.lit("E")
    return F.when(is_entry, -value).otherwise(value)


def in_period(day, start, end) -> Column:
    """The date lies in (start, end]; NULL bounds give NULL, which sums treat as out."""
    return (col(day) > col(start)) & (col(day) <= col(end))


def period_sum(measure: Column, day, start, end) -> Column:
    """Sum of `measure` over rows dated in (start, end]; NULL when no row qualifies."""
    return F.sum(F.when(in_period(day, start, end), measure))


def safe_divide(numerator, denominator) -> Column:
    """numerator / denominator as doubles; NULL on a NULL or zero denominator."""
    den = col(denominator).cast(DoubleType())
    return F.when(den != F.lit(0.0), col(numerator).cast(DoubleType()) / den)


def days_between(start, end) -> Column:
    """Whole days from start to end (end minus start)."""
    return F.datediff(col(end), col(start))


def daily_rate(measure, start, end) -> Column:
    """measure per day of the period (start, end]; NULL on a NULL input or a zero-day period."""
    return safe_divide(measure, days_between(start, end))


def severity_band(loss, sales, rules: Rules = RULES) -> Column:
    """Severity band of loss / sales, compared exactly in decimal.

    The ratio, in percent, is tested against each cut without dividing: with positive
    sales `loss * 100 > cut * sales`, with negative sales the inequality turns. Zero or
    NULL sales and NULL loss give NULL, and a ratio exactly on the lowest cut gives NULL.
    """
    loss_c, sales_c = col(loss), col(sales)
    scaled = loss_c * F.lit(100)

    def above(cut: str) -> Column:
        threshold = sales_c * F.lit(Decimal(cut))
        return F.when(sales_c > 0, scaled > threshold).when(sales_c < 0, scaled < threshold)

    def below(cut: str) -> Column:
        threshold = sales_c * F.lit(Decimal(cut))
        return F.when(sales_c > 0, scaled < threshold).when(sales_c < 0, scaled > threshold)

    band = None
    for label, cut in rules.severity_cuts:
        band = F.when(above(cut), F.lit(label)) if band is None else band.when(above(cut), F.lit(label))
    lowest = rules.severity_cuts[-1][1]
    band = band.when(below(lowest), F.lit(rules.low_band))
    return F.when(loss_c.isNotNull() & sales_c.isNotNull() & (sales_c != 0), band)


def upper_trim_ws(c) -> Column:
    """Upper-case and strip leading and trailing white space, tabs included."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def upper_trim(c) -> Column:
    """Upper-case and strip leading and trailing spaces."""
    return F.upper(F.trim(col(c)))


def starts_with_any(c, prefixes) -> Column:
    cond = None
    for p in prefixes:
        term = col(c).startswith(p)
        cond = term if cond is None else (cond | term)
    return cond


def derived_category_key(code, length: int, suffix: str) -> Column:
    """The node key made of the first `length` characters of a dotted code plus a suffix."""
    return F.concat(F.substring(col(code), 1, length), F.lit(suffix))
