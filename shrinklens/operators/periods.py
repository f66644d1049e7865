"""Ledger rows that count, and their sums per count period.

Loss and sales are one computation with different filters and measures: join the
ledger to the (small, broadcast) count calendar, reduce to the store x product grain
with one filtered sum per period, and only then join the product master, so the large
ledger is shuffled once, after map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import at_or_after, event_date, period_sum, signed_move_value
from ..rules import RULES, Rules, lookback_start

CALENDAR_COLUMNS = ("d1", "d2", "d3")


def is_unknown_loss(rules: Rules = RULES) -> Column:
    move_type = F.col("move_type")
    return (
        (F.length(move_type) == 2)
        & F.substring(move_type, 2, 1).isin(*rules.loss_type_second_chars)
        & F.col("document").isNotNull()
        & ~F.col("document").contains(rules.opening_stock_document)
        & F.col("loss_reason").isNull()
    )


def unknown_loss_moves(moves: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Adjustment and transfer movements with no loss reason, outside opening stock.

    The type must be exactly two characters with a loss second character (case-exact);
    the document must be present and free of the opening-stock mark; the loss reason
    must be NULL (an empty string is a reason).
    """
    return moves.where(is_unknown_loss(rules))


def lookback_moves(moves: DataFrame, as_of, rules: Rules = RULES) -> DataFrame:
    """Ledger rows on or after midnight of as_of minus the look-back years."""
    return moves.where(at_or_after("occurred_at", lookback_start(as_of, rules)))


def signed_move_values(moves: DataFrame) -> DataFrame:
    """move_id and the signed cost value of every movement (entries negative)."""
    return moves.select("move_id", signed_move_value().alias("value"))


def eligible_ids(eligible: DataFrame) -> DataFrame:
    """The product ids of an eligible-products relation, each once.

    A relation that already holds only a unique product_id column (such as one prepared
    for a broadcast join) is used as it is.
    """
    if eligible.columns == ["product_id"]:
        return eligible
    return eligible.select("product_id").distinct()


def scan_window(ledger: DataFrame, since: dt.date | None, *, empty: bool = False) -> DataFrame:
    """Rows on or after midnight of `since`; no rows at all when `empty` is set."""
    if empty:
        return ledger.where(F.lit(False))
    return ledger if since is None else ledger.where(at_or_after("occurred_at", since))


def _period_base(
    ledger: DataFrame,
    calendar: DataFrame,
    eligible: DataFrame,
    keys: tuple[str, ...],
    measure: Column,
    names: tuple[str, str],
) -> DataFrame:
    day = event_date("occurred_at")
    cur, prev = names
    reduced = (
        ledger.join(calendar.select("store_id", *CALENDAR_COLUMNS), "store_id")
        .groupBy(*keys, *CALENDAR_COLUMNS)
        .agg(
            period_sum(measure, day, "d2", "d1").alias(cur),
            period_sum(measure, day, "d3", "d2").alias(prev),
        )
    )
    # The product test runs after the reduction: it depends only on product_id, a
    # grouping key, so the sums are unchanged while the join sees far fewer rows.
    return reduced.join(eligible_ids(eligible), "product_id").select(*keys, *CALENDAR_COLUMNS, cur, prev)


def loss_base(
    moves: DataFrame,
    calendar: DataFrame,
    eligible: DataFrame,
    *,
    as_of=None,
    since: dt.date | None = None,
    empty: bool = False,
    rules: Rules = RULES,
) -> DataFrame:
    """Net unknown loss per (store, product, move type) for both count periods.

    Rows come from calendar stores and eligible products, on or after the look-back
    start of `as_of` (full mode) or on or after `since` (incremental mode). A group
    whose rows all fall outside both periods is kept with NULL sums.
    """
    start = lookback_start(as_of, rules) if as_of is not None else since
    rows = scan_window(unknown_loss_moves(moves, rules), start, empty=empty)
    return _period_base(
        rows.select("store_id", "product_id", "move_type", "occurred_at", signed_move_value().alias("value")),
        calendar,
        eligible,
        ("store_id", "product_id", "move_type"),
        F.col("value"),
        ("loss_cur", "loss_prev"),
    )


def sales_base(
    sales: DataFrame,
    calendar: DataFrame,
    eligible: DataFrame,
    *,
    as_of=None,
    since: dt.date | None = None,
    empty: bool = False,
    rules: Rules = RULES,
) -> DataFrame:
    """Sales per (store, product) for both count periods; the amount is summed as is."""
    start = lookback_start(as_of, rules) if as_of is not None else since
    rows = scan_window(sales, start, empty=empty)
    return _period_base(
        rows.select("store_id", "product_id", "occurred_at", "amount"),
        calendar,
        eligible,
        ("store_id", "product_id"),
        F.col("amount"),
        ("sales_cur", "sales_prev"),
    )


# DuckDB statements stating what the queries above return at the default run date.
UNKNOWN_LOSS_PREDICATE_SQL = (
    "regexp_matches(move_type, '^.[AO96]$') and document is not null "
    "and not contains(document, 'INVT.INI.EF') and loss_reason is null"
)

UNKNOWN_LOSS_MOVES_SQL = f"select * from stock_moves where {UNKNOWN_LOSS_PREDICATE_SQL}"

LOOKBACK_MOVES_SQL = "select * from stock_moves where occurred_at >= timestamp '2023-01-03 00:00:00'"

SIGNED_VALUE_SQL = "case when starts_with(move_type, 'E') then -(quantity * unit_cost) else quantity * unit_cost end"

SIGNED_MOVE_VALUES_SQL = f"select move_id, {SIGNED_VALUE_SQL} as value from stock_moves"
