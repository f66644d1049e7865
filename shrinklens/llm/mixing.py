"""Mix sources to target weights along a curriculum.

Each source has a weight and a schedule of how much it is asked for in each phase of
training. The integral of the schedule is the source's cumulative demand for words. A
document that starts at some word of its source is due when the demand reaches that
word, so the inverse of the demand gives its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
# Relative demand in equally long phases of training, for the sources in turn.
SCHEDULES = ((1.0, 1.0, 1.0), (1.0, 2.0, 3.0), (3.0, 2.0, 1.0))
# Runs of documents of a source whose words are summed before they are ordered.
RUNS = 4096

_ADDED = ("size", "source_size", "target", "taken", "position", "repeat_position")


def word_count(text: str = "text") -> Column:
    """Runs of characters between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], epochs: float, most_repeats: int) -> DataFrame:
    """Add to a table of sources (source, source_size) each one's `turn` and `target` in words.

    Sources in code-point order, null last, take `weights` in turn. They share `epochs`
    times all words by weight; a target stops at `most_repeats` times its source's words,
    and what is left over is shared by weight among the others. In other words there is
    one number of words per unit of weight that uses everything up: the sources that it
    would take over their limit are those with the least limit per weight.
    """
    ordered = W.orderBy(F.col("source").asc_nulls_last())
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "turn")
    turns = sizes.withColumn("turn", F.row_number().over(ordered) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    shared = turns.withColumn("weight", weight).withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
    below, onward = by_limit.rowsBetween(W.unboundedPreceding, -1), by_limit.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (
        epochs * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    # The first source that the level doesn't take to its limit, and all after it, get the level.
    return (
        shared.withColumn("level", level)
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("first", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))).over(everything))
        .withColumn("level", F.when(F.col("place") >= F.col("first.place"), F.col("first.level")))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "turn", "target")
    )


def due(share: Column, turn: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """When in training (0 to 1) a source's demand reaches a share of its target: the inverse of the schedule's integral."""
    inverses = []
    for phases in schedules:
        whole, before, steps = sum(phases), 0.0, []
        for i, demand in enumerate(phases):
            if demand > 0:
                after = before + demand / whole
                steps.append((after, (F.lit(i) + (share - before) / (after - before)) / len(phases)))
                before = after
        # phases from the last back to the first: the last one needs no condition
        inverses.append(reduce(lambda later, step: F.when(share < step[0], step[1]).otherwise(later), reversed(steps[:-1]), steps[-1][1]))
    return F.least(F.lit(1.0), F.element_at(F.array(*inverses), (turn % len(schedules) + 1).cast("int")))


def mix(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    epochs: float = 1.5,
    most_repeats: int = 2,
    text: str = "text",
) -> DataFrame:
    """Every document with what the mix takes of it and when; columns of those names are replaced.

    `taken` is in words and counts repeats. A source gives its documents in an order fixed
    by a hash, over and over, until its target is met to the word, so the last document may
    be taken in part. `position` is when its first pass is due (null: not taken) and
    `repeat_position` when its second is. Reruns agree. Repeated rows count as often as
    they occur. Sources are split into runs of documents that are summed first, so that
    one source may hold most of the rows.
    """
    if most_repeats > 2:
        raise ValueError("a document is taken twice at most")
    rows = documents.drop(*_ADDED).withColumns(
        {
            "size": word_count(text),
            "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "_order": F.xxhash64(F.lit(1), "doc_id"),
        }
    )
    rows = rows.withColumn("_run", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(RUNS)))
    runs = rows.groupBy("_source", "_run").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    runs = runs.withColumn("before", F.sum("words").over(W.partitionBy("_source").orderBy("_run")) - F.col("words"))
    sources = runs.groupBy("_source").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, epochs, most_repeats)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "turn", "target")
    placed = runs.select("_source", "_run", "before").join(targets, "_source")
    within = W.partitionBy("_source", "_run").orderBy("_order", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    start = F.col("before") + F.sum("size").over(within) - F.col("size")
    mixed = rows.join(placed, ["_source", "_run"]).withColumn("_start", start).withColumn("_asked", F.round("target").cast("long"))

    def taken(first: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), F.col("_asked") - first)).cast("long")

    first, second = F.col("_start"), F.col("_start") + F.col("source_size")
    mixed = mixed.withColumn("taken", taken(first) + taken(second))
    for name, at in (("position", first), ("repeat_position", second)):
        mixed = mixed.withColumn(name, F.when(taken(at) > 0, due(at / F.col("_asked"), F.col("turn"), schedules)))
    return mixed.select(*[f"`{c}`" for c in documents.columns if c not in _ADDED], *_ADDED)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents sorted by position across all partitions; those not taken come last.

    Spark samples the positions first, so give it a table that is written already.
    """
    order = [F.asc_nulls_last("position"), "doc_id"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def each_pass(mixed: DataFrame) -> DataFrame:
    """One row per pass over a document, with that pass's position."""
    return mixed.withColumn("position", F.explode(F.array_compact(F.array("position", "repeat_position")))).drop("repeat_position")
