"""Keyed merges of a batch into a published table, as anti join plus union.

These compute the new state of a table; `MartStore.replace_table` (or a refresh)
writes and publishes it in one step. Where a catalog supports `MERGE INTO`, the same
semantics are `WHEN MATCHED THEN UPDATE / WHEN NOT MATCHED THEN INSERT`; plain
Parquet does not, so the state is recomputed and rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import spread_by_key

# Mart rows are wide: a task that compares two versions holds two or three kilobytes a row.
COMPARED_ROWS_PER_TASK = 50_000


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row whose key is not in the batch, plus every batch row.

    All target rows of a batch key go, even when the batch holds fewer rows for it.
    Applying the same batch twice gives the same result.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    return target.join(batch_keys, keys, "left_anti").unionByName(batch.select(*target.columns))


def delete_by_scope(target: DataFrame, scope: DataFrame, key: str = "store_id") -> DataFrame:
    """Target rows whose `key` is not in the scope; repeated kept rows stay repeated.

    A scope that is a single key column is used as given (so a broadcast hint on it
    holds); anything else is reduced to its distinct keys first.
    """
    keys = scope if scope.columns == [key] else scope.select(key).distinct()
    return target.join(keys, key, "left_anti")


def replace_by_scope(target: DataFrame, batch: DataFrame, scope: DataFrame, key: str = "store_id") -> DataFrame:
    """Drop every target row of the scope, then add the batch rows.

    Unlike an upsert, a target row of a scoped store that the batch lacks goes too.
    """
    return delete_by_scope(target, scope, key).unionByName(batch.select(*target.columns))


def changes_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that turn one version of a keyed table into another: keys, `change` and the later values.

    `change` is 'insert' for a key that only `after` holds, 'delete' for one that only
    `before` holds (its values are NULL), and 'update' where any value differs. NULL equals
    NULL and differs from everything else. Both tables have the columns of `after`, and
    rows that share a key are copies, of which one counts. The rows of both are counted at
    once, to size the tasks that compare them, so pass written tables.
    """
    keys = list(keys)
    values = [c for c in after.columns if c not in keys]
    n_rows = before.count() + after.count()

    def version(table: DataFrame, name: str) -> DataFrame:
        once = spread_by_key(table, keys, n_rows, COMPARED_ROWS_PER_TASK).dropDuplicates(keys)
        return once.select(*keys, F.struct(*[F.col(f"`{c}`") for c in values]).alias(name))

    joined = version(before, "_before").join(version(after, "_after"), keys, "full")
    change = (
        F.when(F.col("_before").isNull(), "insert")
        .when(F.col("_after").isNull(), "delete")
        .when(~F.col("_before").eqNullSafe(F.col("_after")), "update")
    )
    return joined.select(*keys, change.alias("change"), *[F.col("_after")[c].alias(c) for c in values]).where(F.col("change").isNotNull())


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`target` with the changes of `changes_by_key` made, one row per key that they touch."""
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select(*target.columns))
