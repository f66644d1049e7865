from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shrinklens.llm.negatives import Tree, VectorIndex, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score double"


def by_definition(rows, is_anchor, positives=5, negatives=5) -> set[tuple]:
    usable = {}
    for vec_id, label, embedding, _ in rows:
        if vec_id is not None and label is not None and embedding and len(embedding) == 8 and all(x is not None and np.isfinite(x) for x in embedding):
            row = label, [int(np.floor(256 * float(np.float32(x)))) for x in embedding]
            usable[vec_id] = min(usable.get(vec_id, row), row)
    ids = sorted(usable)
    labels = np.array([usable[i][0] for i in ids])
    vectors = np.array([usable[i][1] for i in ids])
    found = set()
    for at, anchor in enumerate(ids):
        if not is_anchor(anchor):
            continue
        scores = vectors @ vectors[at]
        ranked = [i for i in sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i])) if i != at]
        for p in [i for i in ranked if labels[i] == labels[at]][:positives]:
            fits = [i for i in ranked if labels[i] != labels[at] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(anchor, ids[p], rank, ids[i], int(scores[p]), int(scores[i])) for rank, i in enumerate(fits[:negatives], 1)}
    return found


def clustered(n: int) -> list[tuple]:
    """Vectors around a few centres, of different lengths, a third of them equal, some unusable."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(n):
        vector = centres[0] if i % 3 == 0 else (centres[rng.integers(12)] + 0.2 * rng.normal(size=8)) * rng.choice([0.1, 1, 3])
        rows.append((i, int(rng.integers(4)), [float(x) for x in vector], 0.5))
    nan = [float("nan")] * 8
    return [*rows, rows[1], (2, 0, rows[5][2], None), (None, 1, rows[4][2], None), (n, None, rows[4][2], None), (n + 1, 1, None, None),
            (n + 2, 1, nan, None), (n + 3, 1, [1.0, None, *[0.0] * 6], None), (n + 4, 1, [1.0], None), (n + 5, 1, [0.0] * 8, None), (n + 6, 1, [], None)]


@pytest.mark.parametrize("leaf_rows, slice_rows", [(40, 25), (100_000, 16_384)])
def test_negatives_match_their_definition(spark, leaf_rows, slice_rows):
    rows = clustered(600)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, leaf_rows=leaf_rows, slice_rows=slice_rows)
    expected = by_definition(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert {tuple(r) for r in found.collect()} == expected


def test_few_and_no_rows(spark):
    few = [(0, 1, [1.0] * 8, None), (1, 1, [0.9] * 8, None), (2, 2, [0.8] * 8, None)]
    found = hard_negatives(spark.createDataFrame(few, SCHEMA), F.col("vec_id") == 0)
    assert {tuple(r) for r in found.collect()} == by_definition(few, lambda i: i == 0) != set()
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_clustered_vectors_are_searched_in_few_leaves(spark):
    """Rings around a cluster miss most other leaves, and never one with a vector in them."""
    rng = np.random.default_rng(2)
    centres = 200 * rng.normal(size=(30, 8))
    points = np.floor(np.repeat(centres, 100, axis=0) + 5 * rng.normal(size=(3_000, 8))).astype(np.int64)
    vectors = spark.createDataFrame([(i, 0, [int(x) for x in p]) for i, p in enumerate(points)], "vec_id bigint, label bigint, vector array<bigint>")
    tree = VectorIndex(vectors, leaf_rows=100).tree
    assert isinstance(tree, Tree) and tree.nodes
    leaf = tree.descend(points)[0]
    scores = points[::50] @ points.T
    high = scores.max(axis=1, keepdims=True)
    low = high - 5_000
    search, met = tree.leaves_met(points[::50], low, high)
    visited = set(zip(search.tolist(), met.tolist()))
    within = np.argwhere((scores >= low) & (scores <= high))
    assert {(int(a), int(leaf[b])) for a, b in within} <= visited
    assert len(visited) < 0.4 * len(points[::50]) * len(np.unique(leaf))
