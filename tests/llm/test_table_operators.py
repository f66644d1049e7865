"""Operators on whole tables: groups of near duplicates, neighbours and source mixes."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shrinklens.llm import neighbours
from shrinklens.llm.components import connected_components
from shrinklens.llm.mixing import due, mix
from shrinklens.llm.neighbours import Hasher, inner_products, nearest
from shrinklens.llm.simhash import build_tree, dealt, linked, links_of, near_duplicates, routes


def groups_of(points, radius):
    """Smallest index that each point reaches over links, by brute force."""
    near = np.bitwise_count(points[:, None] ^ points) <= radius
    label = np.arange(len(points))
    while True:
        lower = np.where(near, label, len(points)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_vantage_trees_lose_no_link():
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (150, 12), dtype=np.uint64)
    points = np.unique(np.bitwise_xor.accumulate(np.column_stack([seeds, flips]), axis=1).ravel())
    tree, shards = build_tree(points[::7], 8)
    index, shard, home = routes(tree, points, 2)
    assert shards > 4 and np.bincount(index[home]).tolist() == [1] * len(points)
    pairs = [p for s in range(shards) for p in linked(points[index[shard == s]], home[shard == s], 2, leaf_rows=20)]
    a, b = np.searchsorted(points, np.concatenate(pairs)).T
    label = np.arange(len(points))
    for _ in range(len(points)):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (label == before).all():
            break
    assert (label == groups_of(points, 2)).all()


@pytest.mark.parametrize("shard_rows", [10_000, 100])
def test_dealt_fingerprints_lose_no_link(spark, shard_rows):
    """Chains of near fingerprints, of which 900 agree on their upper 22 bits: too many for a small shard."""
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    seeds[:150] = seeds[:150] & np.uint64((1 << 42) - 1) | np.uint64(5 << 42)
    flips = np.uint64(1) << rng.integers(0, 42, (200, 5), dtype=np.uint64)
    points = np.unique(np.bitwise_xor.accumulate(np.column_stack([seeds, flips]), axis=1).ravel())
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint bigint")
    found = connected_components(links_of(dealt(table, 2, shard_rows), 2)).toPandas()
    got = found.groupby("component")["node"].apply(frozenset)
    label = groups_of(points, 2)
    want = {frozenset(points[label == i].view(np.int64).tolist()) for i in np.unique(label)}
    assert set(got) == {group for group in want if len(group) > 1}


def test_a_larger_table_deals_no_more_copies_of_a_fingerprint(spark):
    table = spark.range(8_000).select(F.xxhash64("id").alias("fingerprint"))
    copies = [dealt(part, 2, shard_rows=500).count() / part.count() for part in (table.limit(2_000), table)]
    assert copies == [3, 3]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_fingerprints_and_copies(make_documents, odd_documents):
    text = "one two three four five six"
    rows = {r.doc_id: r for r in near_duplicates(make_documents([text, text.upper(), "a b", None, ""]), 3, 2).collect()}
    hashes = [xxhash.xxh64_intdigest(" ".join(text.split()[i : i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert rows[0].fingerprint % (1 << 64) == want and rows[1].component_id == 0
    assert rows[2].fingerprint % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)
    assert rows[3].fingerprint == 0 and rows[4].component_id == 3
    assert near_duplicates(odd_documents, 3, 2).count() == odd_documents.count()
    assert near_duplicates(odd_documents.limit(0), 3, 2).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((60, 16)), 10, axis=0) + 0.3 * rng.standard_normal((600, 16))
    vectors[500:] = vectors[500]  # many equal vectors, whose ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=5, slice_rows=50).toPandas()
    queries = np.arange(0, 600, 20)
    scores = inner_products(vectors[queries], vectors)
    scores[np.arange(len(queries)), queries] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    got = {q: g.sort_values("rank")["vec_id"].tolist() for q, g in found.groupby("query_id")}
    assert sorted(got) == queries.tolist()
    assert np.mean([len(set(got[q]) & set(b)) / 5 for q, b in zip(queries, best)]) >= 0.9
    assert got[520] == [500, 501, 502, 503, 504]
    assert nearest(table.limit(0), table, k=5).count() == 0


@pytest.mark.parametrize("n, longest", [(12, 1), (400, 1), (400, 1000)])
def test_every_query_gets_all_its_neighbours(spark, n, longest):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((n, 32))
    vectors[0] *= longest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    # few probes, so that many queries meet next to nothing
    found = nearest(table, table, k=20, probes=2, slice_rows=150).toPandas()
    assert found.groupby("query_id").size().to_dict() == {i: min(20, n - 1) for i in range(n)}
    if n <= 20:
        scores = inner_products(vectors, vectors)
        assert all(np.isclose(r.score, scores[r.query_id, r.vec_id]) for r in found.itertuples())


def test_queries_are_compared_in_blocks(spark, monkeypatch):
    best = neighbours._best

    def bounded(ids, stored, queries, sought, k):
        assert len(queries) <= 100
        return best(ids, stored, queries, sought, k)

    monkeypatch.setattr(neighbours, "_best", bounded)
    vectors = np.random.default_rng(4).standard_normal((400, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert nearest(table, table, k=5, slice_rows=50).count() == 400 * 5


def test_one_long_vector_leaves_the_others_apart():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((500, 32))
    hasher = Hasher(32, 1000 * np.linalg.norm(vectors, axis=1).max(), 1, 8, 2.2)
    assert len(np.unique(hasher.buckets(np.floor(hasher.grid(vectors, query=False))))) > 50


def test_mix_meets_targets_and_repeats_at_most_twice(make_documents, odd_documents):
    sizes = [3, 500, 40, 0, 7, 90, 1000, 11, 5, 60, 2, 33]
    documents = make_documents(["w " * n for n in sizes], source=lambda i: ["a", "b", None, "c"][i % 4])
    mixed = mix(documents).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all() and (mixed["taken"] <= 2 * mixed["size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.5).all() and np.isclose(by_source["target"].sum(), 1.5 * sum(sizes))
    # weights 3, 1, 2, 3 for a, b, c and null; those over twice their size give the rest to the others
    sums = {"a": 3 + 7 + 5, "b": 500 + 90 + 60, "c": 0 + 11 + 33, None: 40 + 1000 + 2}
    weights, capped, total = {"a": 3, "b": 1, "c": 2, None: 3}, set(), 1.5 * sum(sizes)
    while True:
        left = total - sum(2 * sums[s] for s in capped)
        share = {s: left * w / sum(weights[t] for t in weights if t not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s, n in share.items() if n > 2 * sums[s]}
        if not over:
            break
        capped |= over
    want = {s: share.get(s, 2 * sums[s]) for s in sums}
    assert all(np.isclose(r["target"], want[s if isinstance(s, str) else None]) for s, r in by_source.iterrows())
    assert mix(odd_documents).count() == odd_documents.count() and mix(odd_documents.limit(0)).count() == 0


def test_due_inverts_the_schedule(spark):
    from pyspark.sql import functions as F

    shares = [(0.0,), (0.25,), (0.5,), (1.0,)]
    rows = spark.createDataFrame(shares, "s double").select(due(F.col("s"), F.lit(0), [(1.0, 3.0)]).alias("t")).collect()
    assert np.allclose([r.t for r in rows], [0, 0.5, 0.5 + 0.5 / 3, 1])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_keeps_clean_documents(spark, data_root, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert result.select("doc_id").distinct().count() > 0.6 * documents.select("doc_id").distinct().count()
    assert {"position", "taken", *documents.columns} <= set(result.columns)
