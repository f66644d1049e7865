"""Helpers that measure a table first: to broadcast it only if it is small, or to cut it into small tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import work_root

# A derived store-grain table (one row per store) is broadcast up to this many rows;
# beyond it the join falls back to a shuffle on the key.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# A product-grain table (flags, eligible ids: a few int columns per product) is
# broadcast up to this many rows.
PRODUCT_BROADCAST_MAX_ROWS = 1_000_000

# Rows of a task that sorts or groups by a key with about as many values as there are rows.
ROWS_PER_TASK = 250_000


def spread_by_key(df: DataFrame, keys: Sequence[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Shuffle the `rows` rows of `df` by their keys into tasks of about `rows_per_task` rows.

    Left to itself, adaptive execution sizes tasks by their compressed bytes. Rows that
    compress well then end up by the million in one task, whose memory grows with the table.
    Grouping by these keys, or joining tables spread alike, needs no further shuffle.
    """
    return df.repartition(max(1, -(-rows // rows_per_task)), *[F.col(f"`{key}`") for key in keys])


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a folder of its own in the shared work folder and read it from there."""
    folder = work_root(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, name: str = "join_side") -> DataFrame:
    """Write `df` as a table, count it, and mark it for broadcast only if it has at most `max_rows` rows.

    Used for relations Spark cannot size before running them (an aggregate of a large
    ledger that is known to collapse to one row per store). Every call writes a table of its
    own in the shared folder. A cached relation would not do: Spark answers a later, equal
    query from it, even after new source files have landed.
    """
    table = kept_table(df, name)
    return F.broadcast(table) if table.count() <= max_rows else table
