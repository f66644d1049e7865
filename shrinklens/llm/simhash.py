"""Near duplicates by SimHash fingerprints, paired through vantage-point trees.

The 64 bits are parted into one block more than the bits that a pair may differ in, so
every pair agrees on a whole block. Fingerprints that agree on one form a group, and each
is in as many groups as there are blocks, however large the table is.

A group is cut by Hamming distance to vantage points. A pair within the radius may lie on
both sides of a cut, but then the triangle inequality keeps both close to it, so only
fingerprints near a cut visit the other side. The cutting goes on until few enough
fingerprints are left to compare them all. Groups too large for one task are cut into
shards in the same way first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .batches import add_text_columns, written
from .components import connected_components
from .text_arrays import LOWER

SHARD_ROWS = 16_000
LEAF_ROWS = 1_000
SAMPLE_PER_SHARD = 64

# A tree is (vantage point, largest inner distance, inner tree, outer tree), or a shard's number.
Tree = tuple | int


def fingerprints(documents: DataFrame, shingle_words: int, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns of every document with its 64-bit SimHash `fingerprint` (long).

    Words are what ASCII blanks separate, with A to Z in lower case. A bit is set if it is
    set in over half of the XXH64 hashes (seed 42) of the shingles, repeats included. A
    text with fewer words is one shingle; without any word the fingerprint is zero.
    """

    def make():
        def simhash(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            lower = LOWER[data].tobytes()
            prints = np.zeros(len(offsets) - 1, dtype=np.uint64)
            for i in range(len(prints)):
                hashes = _shingle_hashes(lower[offsets[i] : offsets[i + 1]].split(), shingle_words)
                if len(hashes):
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    prints[i] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0]
            return [pa.array(prints.view(np.int64))]

        return simhash

    return add_text_columns(documents, make, "fingerprint bigint", keep, text)


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(joined, 42)], dtype=np.uint64)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[size:])], dtype=np.uint64)


def build_tree(sample: np.ndarray, shards: int) -> tuple[Tree, int]:
    """A vantage-point tree with about `shards` leaves, halving the sample at each cut."""
    numbers = iter(range(1 << 30))

    def cut(points: np.ndarray, leaves: int) -> Tree:
        halves = split(points) if leaves > 1 else None
        if halves is None:
            return next(numbers)
        point, middle, inner = halves
        return point, middle, cut(points[inner], leaves - leaves // 2), cut(points[~inner], leaves // 2)

    tree = cut(np.unique(sample), shards)
    return tree, next(numbers)


def split(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point, the median distance to it, and which points lie within that.

    None if the points can't be parted.
    """
    if len(points) < 2:
        return None
    point = points[0]
    distance = np.bitwise_count(points ^ point)
    middle = int(np.median(distance))
    middle = min(middle, int(distance.max()) - 1)
    return point, middle, distance <= middle


def sides(points: np.ndarray, home: np.ndarray, point: np.uint64, middle: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points must go to the inner and to the outer side of a cut.

    A resident (`home`) goes to its own side, and an outer one near the cut visits the
    inner side as well, which is enough for one of each pair to meet the other. A visitor
    goes wherever a resident within the radius may be.
    """
    distance = np.bitwise_count(points ^ point).astype(np.int16)
    inner = distance <= middle + radius
    outer = np.where(home, distance > middle, distance > middle - radius)
    return inner, outer


def routes(tree: Tree, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of a point, shard, whether it lives there) for every shard that a point has to be in."""
    found = []

    def walk(node: Tree, index: np.ndarray, home: np.ndarray) -> None:
        if not len(index):
            return
        if not isinstance(node, tuple):
            found.append((index, np.full(len(index), node), home))
            return
        point, middle, inner_tree, outer_tree = node
        here = points[index]
        inner, outer = sides(here, home, point, middle, radius)
        lives_in = home & (np.bitwise_count(here ^ point) <= middle)
        walk(inner_tree, index[inner], lives_in[inner])
        walk(outer_tree, index[outer], home[outer])

    walk(tree, np.arange(len(points)), np.ones(len(points), dtype=bool))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))


def linked(points: np.ndarray, home: np.ndarray, radius: int, leaf_rows: int = LEAF_ROWS) -> Iterator[np.ndarray]:
    """Pairs (n x 2) that connect all points of a shard that links within the radius connect.

    Each leaf gives at most one pair a point, however many links there are in it.
    """
    residents = int(home.sum())
    if residents == 0 or len(points) < 2:
        return
    halves = split(points[home]) if residents > leaf_rows else None
    if halves is None or halves[2].mean() > 0.95:
        yield _leaf_links(points, home, radius)
        return
    point, middle, _ = halves
    inner, outer = sides(points, home, point, middle, radius)
    lives_in = home & (np.bitwise_count(points ^ point) <= middle)
    yield from linked(points[inner], lives_in[inner], radius, leaf_rows)
    yield from linked(points[outer], home[outer], radius, leaf_rows)


def _leaf_links(points: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """Compare residents with all, in blocks; then walk each group of linked points once."""
    near = np.zeros(len(points), dtype=bool)
    residents = np.flatnonzero(home)
    rows = max(1, (1 << 22) // len(points))
    for i in range(0, len(residents), rows):
        block = residents[i : i + rows]
        close = np.bitwise_count(points[block, None] ^ points) <= radius
        close[np.arange(len(block)), block] = False
        near[block] |= close.any(axis=1)
        near |= close.any(axis=0)
    left = np.unique(points[near])
    pairs = []
    while len(left):
        root, wave, left = left[0], left[:1], left[1:]
        while len(wave) and len(left):
            reached = np.zeros(len(left), dtype=bool)
            for i in range(0, len(wave), rows):
                reached |= (np.bitwise_count(wave[i : i + rows, None] ^ left) <= radius).any(axis=0)
            wave, left = left[reached], left[~reached]
            pairs.append(np.column_stack([wave, np.full(len(wave), root)]))
    return np.concatenate(pairs) if pairs else np.zeros((0, 2), dtype=np.uint64)


def bit_blocks(radius: int) -> list[tuple[int, int]]:
    """(first bit, mask) of `radius` + 1 blocks of a fingerprint's bits. A pair within the radius agrees on one."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [(first, (1 << (last - first)) - 1) for first, last in zip(edges, edges[1:])]


def dealt(distinct: DataFrame, radius: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Every fingerprint once for each block of its bits, dealt to groups that fit into a task.

    A group is one `block`, `place` and `shard`. It holds whole sets of fingerprints that
    agree on the block, or a shard of one set of over `shard_rows`. Only there may a
    fingerprint come more often; where `home` is false, it visits. For such sets a sample of
    `SAMPLE_PER_SHARD` fingerprints a shard goes to the driver. It decides where shards are
    cut, not what is found.
    """
    values = [F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1)) for first, mask in bit_blocks(radius)]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*values)).alias("block", "value"))
    sizes = keyed.groupBy("block", "value").agg(F.count("*").alias("size"))
    crowded = written(sizes.where(F.col("size") > shard_rows), "crowded_blocks")
    n_crowded = crowded.agg(F.sum("size")).first()[0] or 0
    bundles = max(1, -(-distinct.count() // shard_rows))
    bundled = keyed.join(crowded, ["block", "value"], "left_anti") if n_crowded else keyed
    bundled = bundled.select(
        "block", F.pmod(F.xxhash64("value"), F.lit(bundles)).alias("place"), F.lit(-1).alias("shard"), "fingerprint", F.lit(True).alias("home")
    )
    if not n_crowded:
        return bundled
    inside = written(keyed.join(crowded, ["block", "value"], "left_semi").select("block", "value", "fingerprint"), "crowded_fingerprints")
    shards = -(-n_crowded // shard_rows)
    share = min(1.0, SAMPLE_PER_SHARD * shards / n_crowded)
    sample = inside.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(1_000_000 * share) + 1).select("fingerprint")
    tree, _ = build_tree(sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), shards)

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            index, shard, home = routes(tree, frame["fingerprint"].to_numpy(np.int64).view(np.uint64), radius)
            yield frame.iloc[index].assign(shard=shard, home=home)[["block", "value", "shard", "fingerprint", "home"]]

    return bundled.union(inside.mapInPandas(route, "block int, value bigint, shard int, fingerprint bigint, home boolean"))


def links_of(groups: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of the dealt `groups` that links within the radius connect."""
    blocks = bit_blocks(radius)

    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        points, home = frame["fingerprint"].to_numpy(np.int64).view(np.uint64), frame["home"].to_numpy(bool)
        first, mask = blocks[key[0]]
        values = (points >> np.uint64(first)) & np.uint64(mask)
        order = np.lexsort((points, values))
        points, home, values = points[order], home[order], values[order]
        edges = np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])), len(values))
        several = np.flatnonzero(np.diff(edges) > 1)
        found = [p for i in several for p in linked(points[edges[i] : edges[i + 1]], home[edges[i] : edges[i + 1]], radius) if len(p)]
        pairs = np.concatenate(found).view(np.int64) if found else np.zeros((0, 2), dtype=np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return groups.groupBy("block", "place", "shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, shingle_words: int, radius: int, text: str = "text", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Every document's doc_id, `fingerprint` (long) and `component_id`.

    Fingerprints link at `radius` or fewer differing bits; component_id is the smallest
    doc_id that links reach. Rows without a doc_id get the component's id, too, and don't
    name one; rows that repeat an id stay apart. Texts of equal fingerprints cost one
    comparison.
    """
    ship_package(documents.sparkSession)
    rows = written(fingerprints(documents, shingle_words, ["doc_id"], text), "fingerprints")
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    members = connected_components(links_of(dealt(distinct, radius, shard_rows), radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(members, "fingerprint")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = distinct.join(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    # Written, so that both sides of the join are plain tables and Spark can split a fingerprint that most documents have.
    return rows.join(written(named, "named_fingerprints"), "fingerprint").select("doc_id", "fingerprint", "component_id")
