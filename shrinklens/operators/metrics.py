"""Per-store ratios: segment shares, loss-to-sales indices, severity band, daily loss.

Sums stay exact decimals; ratios are doubles from dividing the decimals cast to double.
The severity band is decided in decimal without dividing, so a ratio exactly on a
cut cannot slip into the next band through rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import daily_rate, severity_band
from ..rules import LOSS_SEGMENTS, PERIODS, RULES, SALES_SEGMENTS, Rules


def share_columns() -> list[str]:
    return [f"share_{p}_{s}" for p in PERIODS for s in LOSS_SEGMENTS]


def index_columns() -> list[str]:
    return [c for p in PERIODS for c in [f"index_{p}"] + [f"index_{p}_{s}" for s in SALES_SEGMENTS]]


def ratio_sql(numerator: str, denominator: str) -> str:
    """numerator / denominator in doubles, NULL on a NULL or zero denominator (as SQL text,
    the same expression as `functions.safe_divide`)."""
    den = f"CAST(`{denominator}` AS DOUBLE)"
    return f"CASE WHEN {den} != 0.0 THEN CAST(`{numerator}` AS DOUBLE) / {den} END"


def share_exprs() -> list[Column]:
    """share_<p>_<seg> = loss_<p>_<seg> / loss_<p>; NULL on a NULL or zero total."""
    return [
        F.expr(ratio_sql(f"loss_{p}_{s}", f"loss_{p}")).alias(f"share_{p}_{s}") for p in PERIODS for s in LOSS_SEGMENTS
    ]


def index_exprs() -> list[Column]:
    """index_<p>[_<seg>] = loss / the store's total sales of the period (never the segment's)."""
    out = []
    for p in PERIODS:
        out.append(F.expr(ratio_sql(f"loss_{p}", f"sales_{p}")).alias(f"index_{p}"))
        out.extend(F.expr(ratio_sql(f"loss_{p}_{s}", f"sales_{p}")).alias(f"index_{p}_{s}") for s in SALES_SEGMENTS)
    return out


def daily_loss_exprs() -> list[Column]:
    return [
        daily_rate("loss_cur", "d2", "d1").alias("daily_loss_cur"),
        daily_rate("loss_prev", "d3", "d2").alias("daily_loss_prev"),
    ]


def severity_expr(rules: Rules = RULES) -> Column:
    return severity_band("loss_cur", "sales_cur", rules).alias("severity")


def loss_and_sales_by_store(loss_by_store: DataFrame, sales_by_store: DataFrame) -> DataFrame:
    """Full outer join of the two store roll-ups; the key comes from either side."""
    return loss_by_store.join(sales_by_store, "store_id", "full")


def store_segment_shares(loss_by_store: DataFrame) -> DataFrame:
    return loss_by_store.select("store_id", *share_exprs())


def store_loss_index(loss_by_store: DataFrame, sales_by_store: DataFrame) -> DataFrame:
    return loss_and_sales_by_store(loss_by_store, sales_by_store).select("store_id", *index_exprs())


def store_severity(loss_by_store: DataFrame, sales_by_store: DataFrame, rules: Rules = RULES) -> DataFrame:
    return loss_and_sales_by_store(loss_by_store, sales_by_store).select(
        "store_id", "loss_cur", "sales_cur", severity_expr(rules)
    )


def store_daily_loss(loss_by_store: DataFrame) -> DataFrame:
    return loss_by_store.select("store_id", "d1", "d2", "d3", *daily_loss_exprs())
