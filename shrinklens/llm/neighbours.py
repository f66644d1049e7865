"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table hashes a vector by where its projections on a few Gaussian directions fall on a grid.
Near vectors often share a bucket, and if not, they mostly lie in a bucket next to it. A
query therefore also visits perturbed buckets, in the order of their estimated success:
the sum of squared distances from the query to the grid lines that it would have to cross.
Largest inner products are found as nearest vectors after one more coordinate has brought
all vectors of a band to the same length; a band's longest vector is at most twice as long
as its shortest. Queries that meet too few vectors are compared with all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .batches import written
from .text_arrays import mixed

TABLES = 4
PROJECTIONS = 8
CELL = 2.2  # width of the grid, in lengths of a band's longest vector
PROBES = 500
# Rows of a bucket, and queries that visit it, that are compared at a time.
SLICE_ROWS = 20_000
HITS = "query_id bigint, vec_id bigint, score double"


class Hasher:
    """The projections of all tables, from a fixed seed."""

    def __init__(self, size: int, longest: float, tables: int, projections: int, cell: float, seed: int = 11):
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((size + 1, tables * projections))
        self.offsets = random.uniform(0, 1, tables * projections)
        self.mixers = random.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1
        self.longest, self.cell, self.shape = longest, cell, (tables, projections)

    def grid(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Where vectors fall on each table's grid. Stored ones are lifted to the length of their band, queries aren't."""
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        unit = vectors / largest
        lengths = np.linalg.norm(unit, axis=1, keepdims=True)
        if not query:
            halvings = np.log2(self.longest) - np.log2(largest) - np.log2(lengths)
            lengths = lengths * np.exp2(np.maximum(0, halvings) % 1)
        scaled = unit / lengths
        lift = np.zeros(len(scaled)) if query else np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return ((np.column_stack([scaled, lift]) @ self.directions) / self.cell + self.offsets).reshape(-1, *self.shape)

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (cells.astype(np.int64) * self.mixers).sum(axis=-1)


def perturbations(projections: int, probes: int) -> np.ndarray:
    """Sets of grid lines to cross, likeliest first, as rows of flags over 2 x projections lines.

    Lines are numbered from the nearest to the farthest. The order uses the expected squared
    distance to the j-th nearest, so it's the same for all queries. No set crosses both lines
    of one projection, which are the j-th nearest and the j-th farthest.
    """
    lines = 2 * projections
    j = np.arange(1, projections + 1)
    near = j * (j + 1) / (4 * (projections + 1) * (projections + 2))
    rest = 1 - (lines + 1 - np.arange(projections + 1, lines + 1)) / (projections + 1)
    k = lines + 1 - np.arange(projections + 1, lines + 1)
    cost = np.concatenate([near, rest + k * (k + 1) / (4 * (projections + 1) * (projections + 2))])
    sets, heap = [()], [(cost[0], (0,))]
    while heap and len(sets) < probes:
        total, chosen = heapq.heappop(heap)
        if all(lines - 1 - c not in chosen for c in chosen):
            sets.append(chosen)
        last = chosen[-1]
        if last + 1 < lines:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    flags = np.zeros((len(sets), lines), dtype=bool)
    for row, chosen in enumerate(sets):
        flags[row, list(chosen)] = True
    return flags


def probe_cells(grid: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """The cells (queries x tables x probes x projections) that each query visits."""
    cells = np.floor(grid)
    below = grid - cells
    lines = np.concatenate([below, 1 - below], axis=-1)
    order = np.argsort(lines, axis=-1)
    n = grid.shape[-1]
    shift = np.where(order < n, -1, 1)
    moves = np.zeros((*grid.shape[:2], len(flags), n))
    for rank in range(2 * n):
        projection = order[..., rank] % n
        np.put_along_axis(
            moves,
            np.broadcast_to(projection[..., None, None], (*grid.shape[:2], len(flags), 1)),
            np.take_along_axis(moves, np.broadcast_to(projection[..., None, None], (*grid.shape[:2], len(flags), 1)), -1)
            + (flags[:, rank] * shift[..., rank, None])[..., None],
            -1,
        )
    return cells[:, :, None, :] + moves


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    cell: float = CELL,
    probes: int = PROBES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """The k candidates with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A row isn't a candidate for its own id. Ties go to
    the smaller vec_id. Scores are exact, in double precision; which candidates are met is
    approximate. Vectors that are null, empty, zero, of another length than most or hold a
    null or non-finite number take no part. A bucket is cut into slices of bounded size, each
    of which gives its k best, so many equal vectors don't meet in one task; queries are dealt
    out in blocks of about the same size, each with its own copy of the slices. A query that
    meets fewer than k candidates is compared with all, so it gets k rows if there are as many.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clean = written(_usable(vectors), "vectors")
    sizes = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    clean = clean.where(F.size("embedding") == size)
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest = float(np.sqrt(clean.agg(F.max(squares)).first()[0]))
    hasher = Hasher(size, longest, tables, projections, cell)
    flags = perturbations(projections, probes)

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                buckets = hasher.buckets(np.floor(hasher.grid(np.stack(frame["embedding"]), query=False)))
                for table in range(tables):
                    yield pd.DataFrame({"tab": table, "bucket": buckets[:, table], "vec_id": frame["vec_id"], "embedding": frame["embedding"]})

    index = written(clean.mapInPandas(store, "tab int, bucket bigint, vec_id bigint, embedding array<double>"), "vector_index")
    groups = max(1, -(-clean.count() // slice_rows))
    # Buckets too full for one slice: at most one for every `slice_rows` rows of the index.
    full = index.groupBy("tab", "bucket").count().where(F.col("count") > slice_rows).toPandas()
    slices = {(t, b): -(-n // slice_rows) for t, b, n in full.itertuples(index=False)}

    def deal(buckets: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (mixed((buckets + part * 7919).view(np.uint64)) % np.uint64(groups)).astype(np.int32)

    asking = _usable(queries).where(F.size("embedding") == size)
    blocks = max(1, -(-asking.count() // slice_rows))

    def block_of(ids: np.ndarray) -> np.ndarray:
        return (mixed(ids.view(np.uint64)) % np.uint64(blocks)).astype(np.int32)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            most = np.array([slices.get(key, 1) for key in zip(frame["tab"], frame["bucket"])], dtype=np.int64)
            yield frame.assign(part=deal(frame["bucket"].to_numpy(), frame["vec_id"].to_numpy() % most))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Which buckets a query visits in each part of each table."""
        for frame in frames:
            for begin in range(0, len(frame), 256):
                some = frame.iloc[begin : begin + 256]
                buckets = hasher.buckets(probe_cells(hasher.grid(np.stack(some["embedding"]), query=True), flags))
                for table in range(tables):
                    query, bucket = np.repeat(np.arange(len(some)), len(flags)), buckets[:, table].ravel()
                    most = np.array([slices.get((table, b), 1) for b in bucket.tolist()], dtype=np.int64)
                    query, bucket = np.repeat(query, most), np.repeat(bucket, most)
                    part = deal(bucket, np.arange(len(bucket)) - np.repeat(np.cumsum(most) - most, most))
                    order = np.lexsort((bucket, part, query))
                    query, bucket, part = query[order], bucket[order], part[order]
                    first = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (part[1:] != part[:-1])))
                    asking = some.iloc[query[first]]
                    yield pd.DataFrame({
                        "tab": table, "part": part[first], "block": block_of(asking["vec_id"].to_numpy()), "query_id": asking["vec_id"].to_numpy(),
                        "embedding": asking["embedding"].to_numpy(), "buckets": np.split(bucket, first[1:]),
                    })

    def rerank(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not len(rows) or not len(asked):
            return none
        visits = pd.DataFrame({"bucket": np.concatenate(asked["buckets"]), "at": np.repeat(np.arange(len(asked)), asked["buckets"].str.len())})
        queries, sought = asked["query_id"].to_numpy(), np.stack(asked["embedding"])
        stored = rows.sort_values("vec_id").groupby("bucket").indices
        ids, embeddings = rows.sort_values("vec_id")["vec_id"].to_numpy(), np.stack(rows.sort_values("vec_id")["embedding"])
        best = [none]
        for bucket, at in visits.drop_duplicates().groupby("bucket")["at"]:
            if bucket in stored:
                here = stored[bucket]
                best.append(_best(ids[here], embeddings[here], queries[at], sought[at], k))
        found = pd.concat(best).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    stored = index.mapInPandas(place, "tab int, bucket bigint, vec_id bigint, embedding array<double>, part int")
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = asking.mapInPandas(visit, "tab int, part int, block int, query_id bigint, embedding array<double>, buckets array<bigint>")
    met = stored.groupBy("tab", "part", "block").cogroup(visits.groupBy("tab", "part", "block")).applyInPandas(rerank, HITS)
    found = written(_ranked(met, k), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = written(asking.join(enough, "vec_id", "left_anti"), "short_queries")
    n_short = short.count()
    if not n_short:
        return found
    compared = _compare_all(clean, short, k, groups, -(-n_short // slice_rows))
    return found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(_ranked(compared, k))


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """The k best distinct hits of each query."""
    top = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("least"), "vec_id"))), 1, k)
    return (
        hits.groupBy("query_id")
        .agg(top.alias("top"))
        .select("query_id", F.posexplode("top").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.least")).alias("score"))
    )


def _compare_all(vectors: DataFrame, queries: DataFrame, k: int, parts: int, blocks: int) -> DataFrame:
    """Each query's k best of each part of the vectors; a task holds one part and one block of queries."""

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        rows = rows.sort_values("vec_id")
        return _best(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_own)).cast("int")
        return table.select("vec_id", "embedding", number.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    stored = dealt(vectors, "part", parts, "block", blocks).groupBy("part", "block")
    asked = dealt(queries, "block", blocks, "part", parts).groupBy("part", "block")
    return stored.cogroup(asked).applyInPandas(compare, HITS)


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vec_id and embedding (doubles) of vectors without nulls or non-finite numbers, but for zero ones."""
    numbers = F.col("embedding").cast(T.ArrayType(T.DoubleType())).alias("embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), numbers).where(F.col("vec_id").isNotNull() & finite & nonzero)


def _best(ids: np.ndarray, stored: np.ndarray, queries: np.ndarray, sought: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k best rows of a bucket, in which rows are ordered by id."""
    parts = []
    step = max(1, (1 << 21) // len(ids))
    for begin in range(0, len(queries), step):
        some = queries[begin : begin + step]
        scores = inner_products(sought[begin : begin + step], stored)
        scores[some[:, None] == ids] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        best = {"query_id": np.repeat(some, order.shape[1]), "vec_id": ids[order].ravel(), "score": np.take_along_axis(scores, order, 1).ravel()}
        parts.append(pd.DataFrame(best))
    best = pd.concat(parts)
    return best[best["score"] > -np.inf]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, summed in the order of the components, so that equal vectors tie exactly."""
    scores = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, right.T):
        scores += np.outer(a, b)
    return scores
