"""Ledgers without repeated lines and mistyped movement codes, and a record of what was corrected."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.sizing import spread_by_key


def clean_code(move_type="move_type") -> Column:
    """A movement code without surrounding white space and with a-z in upper case."""
    trimmed = F.regexp_replace(move_type, r"^\s+|\s+$", "")
    return F.translate(trimmed, ascii_lowercase, ascii_uppercase)


def clean_ledger(ledger: DataFrame, line_id: str) -> DataFrame:
    """One row per line id, with clean movement codes. Rows of one id are copies of each other.

    Cut the ledger to the rows needed first: the others would be shuffled for nothing. The
    rows are counted at once, to size the tasks that compare them.
    """
    return spread_by_key(ledger, [line_id], ledger.count()).dropDuplicates([line_id]).withColumn("move_type", clean_code())


def corrections(ledger: DataFrame, line_id: str, name: str) -> DataFrame:
    """What `clean_ledger` corrects: ledger, line_id, reason, found and corrected.

    There is a record with the reason 'repeated line' for each removed copy, and one with
    'movement code' for each kept row whose code changed, with the code before and after. Only
    ids and codes are shuffled, in tasks sized by the number of rows, which are counted at once.
    """
    lines = spread_by_key(ledger.select(line_id, "move_type"), [line_id], ledger.count())
    lines = lines.groupBy(F.col(line_id).alias("line_id")).agg(F.count("*").alias("copies"), F.max("move_type").alias("found"))
    columns = (F.lit(name).alias("ledger"), "line_id")
    none = F.lit(None).cast("string")
    repeated = lines.where("copies > 1").select(
        *columns, F.lit("repeated line").alias("reason"), none.alias("found"), none.alias("corrected"),
        F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy"),
    ).drop("copy")
    changed = lines.where(F.col("found") != clean_code("found")).select(
        *columns, F.lit("movement code").alias("reason"), "found", clean_code("found").alias("corrected")
    )
    return repeated.unionByName(changed)


def severity_with_date(store_severity: DataFrame, calendar: DataFrame) -> DataFrame:
    """store_id, d1, loss_cur, sales_cur and severity of every store that has a severity row."""
    return store_severity.join(calendar.select("store_id", "d1"), "store_id", "left").select(
        "store_id", "d1", "loss_cur", "sales_cur", "severity"
    )


def restatement(delivered: DataFrame, clean: DataFrame) -> DataFrame:
    """Two versions of `severity_with_date` side by side; a store that one lacks has NULLs there."""
    renamed = clean.select("store_id", *[F.col(c).alias(f"clean_{c}") for c in clean.columns if c != "store_id"])
    return delivered.join(renamed, "store_id", "full")
