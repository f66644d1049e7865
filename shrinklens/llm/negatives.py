"""Mine hard negatives: the rows of another label that score just below a positive.

All vectors lie in a tree of several split points a level; each goes to the nearest one. A
split point stores, for every sibling subtree, the range of distances from it to the vectors
there. A search asks for scores within windows. The larger an inner product, the nearer the
vectors once they are lifted to one length, so a window is a ring around the searching vector.
A subtree is passed over if, for any split point, its range of distances can't meet the ring.
Every vector of the leaves that are left is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .batches import written

FANOUT = 8
LEAF_ROWS = 8_192
SAMPLE_PER_LEAF = 64
# The structure is fitted on at most so many vectors, so beyond these, leaves grow and are read in slices.
MOST_SAMPLED = 65_536
# A task compares at most about so many stored rows with as many searching ones.
SLICE_ROWS = 16_384

_ANY = 1 << 62
# Distances are floating-point numbers; rings and ranges are widened by this share of the longest vector.
_SLACK = 1e-6

VECTORS = "vec_id bigint, label bigint, vector array<bigint>"
HITS = "anchor_id bigint, tag bigint, vec_id bigint, score bigint"
SEARCHES = "anchor_id bigint, label bigint, vector array<bigint>, windows array<struct<tag:bigint,low:bigint,high:bigint>>"


@dataclass
class Node:
    """Split points, the number of each one's subtree, and the distances from each (row) to each subtree (column)."""

    points: np.ndarray
    below: list[int]
    nearest: np.ndarray = field(default=None)
    farthest: np.ndarray = field(default=None)


class Tree:
    """Subtrees are numbered: those with a node in `nodes` part further, the others are leaves."""

    def __init__(self, sample: np.ndarray, longest: float, leaves: int):
        """`sample` are vectors, `longest` is the largest squared length of all."""
        self.longest = longest
        self.nodes: dict[int, Node] = {}
        self._count = 1
        points = np.unique(sample, axis=0)
        if leaves > 1:
            self._part(0, self.lifted(points), leaves)

    def _part(self, number: int, points: np.ndarray, leaves: int) -> None:
        fanout = min(FANOUT, leaves, len(points))
        if fanout < 2:
            return
        chosen = [0]
        gap = np.full(len(points), np.inf)
        while len(chosen) < fanout:
            gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
            chosen.append(int(gap.argmax()))
        node = Node(points[chosen], list(range(self._count, self._count + fanout)))
        self._count += fanout
        self.nodes[number] = node
        home = distances(points, node.points).argmin(axis=1)
        for i, below in enumerate(node.below):
            self._part(below, points[home == i], round(leaves * float(np.mean(home == i))))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all of them the same length."""
        rest = np.maximum(self.longest - np.square(vectors, dtype=np.float64).sum(axis=1), 0)
        return np.column_stack([vectors.astype(np.float64), np.sqrt(rest)])

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """Each vector's leaf, and the ranges (node, split point, place of the subtree, nearest, farthest) seen on the way."""
        leaf, seen = np.zeros(len(vectors), dtype=np.int64), []
        points = self.lifted(vectors)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            number, index = waiting.pop()
            node = self.nodes.get(number)
            if node is None or not len(index):
                leaf[index] = number
                continue
            gaps = distances(points[index], node.points)
            home = gaps.argmin(axis=1)
            for j, below in enumerate(node.below):
                here = gaps[home == j]
                if len(here):
                    seen += [(number, i, j, low, high) for i, (low, high) in enumerate(zip(here.min(axis=0), here.max(axis=0)))]
                waiting.append((below, index[home == j]))
        return leaf, seen

    def set_ranges(self, ranges: pd.DataFrame) -> None:
        """Store the ranges over all vectors; a subtree without any is out of reach."""
        for node in self.nodes.values():
            shape = len(node.points), len(node.points)
            node.nearest, node.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)
        for number, i, j, low, high in ranges.itertuples(index=False):
            self.nodes[number].nearest[i, j], self.nodes[number].farthest[i, j] = low, high

    def leaves_met(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(search, leaf) for all leaves that may hold scores from `low` to `high` in any of a search's windows."""
        squares = np.square(vectors, dtype=np.float64).sum(axis=1, keepdims=True) + self.longest
        slack = _SLACK * (1 + np.sqrt(squares))
        inner = np.sqrt(np.maximum(squares - 2.0 * high, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2.0 * low, 0)) + slack
        outer[low > high] = -np.inf
        points = np.column_stack([vectors.astype(np.float64), np.zeros(len(vectors))])
        met = []
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            number, index = waiting.pop()
            node = self.nodes.get(number)
            if node is None or not len(index):
                met.append((index, np.full(len(index), number)))
                continue
            gap = distances(points[index], node.points)[:, None, :]
            least = np.maximum(gap - outer[index, :, None], inner[index, :, None] - gap)
            most = gap + outer[index, :, None]
            for j, below in enumerate(node.below):
                meets = ((least <= node.farthest[:, j]) & (most >= node.nearest[:, j])).all(axis=2).any(axis=1)
                waiting.append((below, index[meets]))
        return tuple(np.concatenate(part) for part in zip(*met))


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(left - point, axis=1) for point in right], axis=1)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector in whole steps of 1/scale, rounded down, for each usable row.

    Rows with a null id or label, or a null, empty or partly null or non-finite vector are left out. Of
    rows that share an id, the one with the smallest label, then vector, counts.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.struct(F.col("label").cast("bigint").alias("label"), steps.alias("vector")).alias("row")
    )
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def best_in_windows(rows: pd.DataFrame, asked: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """Each window's k best rows: the highest scores from its low to its high end, ties by id."""
    parts = [pd.DataFrame({name.split()[0]: np.zeros(0, np.int64) for name in HITS.split(", ")})]
    if not len(rows) or not len(asked):
        return parts[0]
    ids, labels, stored = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
    tags, low, high = unpacked(asked["windows"])
    anchors, anchor_labels, sought = asked["anchor_id"].to_numpy(), asked["label"].to_numpy(), np.stack(asked["vector"])
    # Products of doubles are exact, and much faster, as long as every sum fits 53 bits.
    largest = np.sqrt(np.square(stored, dtype=float).sum(axis=1).max() * np.square(sought, dtype=float).sum(axis=1).max())
    if largest < 1 << 52:
        stored, sought = stored.astype(np.float64), sought.astype(np.float64)
    step = max(1, (1 << 21) // len(ids))
    for begin in range(0, len(asked), step):
        some = slice(begin, begin + step)
        scores = (sought[some] @ stored.T).astype(np.int64)
        fits = (anchor_labels[some, None] == labels) == same_label
        fits &= anchors[some, None] != ids
        for window in range(tags.shape[1]):
            a, b = np.nonzero(fits & (scores >= low[some, window, None]) & (scores <= high[some, window, None]))
            found = scores[a, b]
            order = np.lexsort((ids[b], -found, a))
            a, b, found = a[order], b[order], found[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            top = place < k
            hits = {"anchor_id": anchors[some][a[top]], "tag": tags[some, window][a[top]], "vec_id": ids[b[top]], "score": found[top]}
            parts.append(pd.DataFrame(hits))
    return pd.concat(parts)


def unpacked(windows: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tags, low and high ends of the windows, a row per search; missing windows are impossible ones."""
    most = max(map(len, windows), default=0)
    filled = [[*((w["tag"], w["low"], w["high"]) for w in some), *[(0, 1, 0)] * (most - len(some))] for some in windows]
    return tuple(np.array(filled, dtype=np.int64).reshape(len(windows), most, 3).transpose(2, 0, 1))


class VectorIndex:
    """All vectors of a table, written by leaf, with the tree that leads to them."""

    def __init__(self, vectors: DataFrame, leaf_rows: int = LEAF_ROWS, slice_rows: int = SLICE_ROWS):
        """`vectors` has the columns of `VECTORS`, all vectors of one length; `vec_id` is unique."""
        spark = vectors.sparkSession
        ship_package(spark)
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        n_rows, longest = vectors.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
        leaves = -(-n_rows // leaf_rows)
        share = min(1.0, SAMPLE_PER_LEAF * leaves / max(1, n_rows), MOST_SAMPLED / max(1, n_rows))
        sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
        found = sample.select("vector").toPandas()["vector"] if leaves > 1 else []
        self.tree = tree = Tree(np.stack(found) if len(found) else np.zeros((0, 1)), longest, leaves)
        self._slice_rows = slice_rows

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    yield frame.assign(leaf=tree.descend(np.stack(frame["vector"]))[0])

        def ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                seen = tree.descend(np.stack(frame["vector"]))[1] if len(frame) else []
                yield pd.DataFrame(seen, columns=["node", "point", "subtree", "nearest", "farthest"])

        self.rows = written(vectors.mapInPandas(place, f"{VECTORS}, leaf bigint"), "vectors_by_leaf")
        seen = self.rows.mapInPandas(ranges, "node bigint, point int, subtree int, nearest double, farthest double")
        # One row for each pair of siblings: at most FANOUT times the number of leaves.
        tree.set_ranges(seen.groupBy("node", "point", "subtree").agg(F.min("nearest"), F.max("farthest")).toPandas())
        self._slices = {leaf: -(-n // slice_rows) for leaf, n in self.rows.groupBy("leaf").count().collect()}

    def search(self, searches: DataFrame, same_label: bool, k: int, home_only: bool = False) -> DataFrame:
        """The k best rows of each window of `searches` (see SEARCHES), as anchor_id, tag, rank, vec_id, score.

        Only rows of the anchor's label count, or only those of other labels; never the anchor. With
        `home_only`, no leaf but the anchor's own is read.
        """
        tree, slices = self.tree, self._slices
        blocks = max(1, -(-searches.count() // self._slice_rows))

        def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if not len(frame):
                    continue
                sought = np.stack(frame["vector"])
                if home_only:
                    index, leaf = np.arange(len(frame)), tree.descend(sought)[0]
                else:
                    index, leaf = tree.leaves_met(sought, *unpacked(frame["windows"])[1:])
                n = np.array([slices.get(number, 0) for number in leaf.tolist()], dtype=np.int64)
                part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield frame.iloc[np.repeat(index, n)].assign(leaf=np.repeat(leaf, n), part=part)

        def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            return best_in_windows(rows, asked, same_label, k)

        def dealt(column: str, n: Column) -> Column:
            return F.pmod(F.xxhash64(column), n)

        every_block = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
        # One row per leaf.
        sizes = self.rows.sparkSession.createDataFrame(list(slices.items()), "leaf bigint, slices bigint")
        stored = self.rows.join(F.broadcast(sizes), "leaf").withColumn("part", dealt("vec_id", F.col("slices"))).drop("slices")
        stored = stored.select("*", every_block)
        visits = searches.mapInPandas(visit, f"{SEARCHES}, leaf bigint, part bigint").withColumn("block", dealt("anchor_id", F.lit(blocks)))
        keys = ["leaf", "part", "block"]
        hits = stored.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(compare, HITS)
        best_first = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    leaf_rows: int = LEAF_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """The hardest negatives of each anchor and positive, ranked from 1.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on vec_id. Scores are
    inner products of whole steps of 1/scale, so they are exact. An anchor's positives are the
    `positives` other rows of its label with the highest scores, and a positive's negatives are
    the `negatives` highest-scoring rows of other labels with at least `least_percent` of
    its score and no more than all of it; ties go to the smaller vec_id. Fewer come if there
    are no more. Rows without a label or a whole vector take no part, nor do vectors of another
    length than most. Scores have to fit 63 bits.
    """
    clean = written(whole_vectors(vectors, scale), "whole_vectors")
    usual = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    clean = clean.where(F.size("vector") == (usual["size"] if usual else 0))
    index = VectorIndex(clean, leaf_rows, slice_rows)

    def window(tag: Column, low: Column, high: Column) -> Column:
        return F.struct(tag.cast("bigint").alias("tag"), low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    anchors = index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    unbounded = window(F.lit(0), F.lit(-_ANY), F.lit(_ANY))
    # The positives of an anchor's own leaf tell how high a score has to be.
    near = index.search(anchors.withColumn("windows", F.array(unbounded)), same_label=True, k=positives, home_only=True)
    floors = written(near.where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("floor")), "score_floors")
    bounded = window(F.lit(0), F.coalesce("floor", F.lit(-_ANY)), F.lit(_ANY))
    searches = anchors.join(floors, "anchor_id", "left").withColumn("windows", F.array(bounded)).drop("floor")
    found = written(index.search(searches, same_label=True, k=positives), "positives")
    # The window's low end is rounded up; below a negative positive there is no window.
    low = F.expr(f"(score * {least_percent} + 99) div 100")
    below = found.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window(F.col("vec_id"), low, F.col("score"))).alias("windows"))
    worst = index.search(anchors.join(below, "anchor_id"), same_label=False, k=negatives)
    scores = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return worst.select(
        "anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
