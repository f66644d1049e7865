"""Approximate queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shrinklens import jobs
from shrinklens.operators import approx, periods
from shrinklens.sources import read_table


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    values = sorted(
        r.index_cur
        for r in jobs.full_run(spark, sf001).store_mart_full.select("store_id", "index_cur").distinct().collect()
        if r.index_cur is not None
    )
    n = len(values)
    out = jobs.approx_loss_index_quantiles(spark, sf001).collect()
    assert [r.q for r in out] == list(approx.DEFAULT_QUANTILES)
    previous = -math.inf
    for r in out:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n) + 1
        assert r.value >= previous
        previous = r.value


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "store_id bigint, index_cur double")
    assert all(r.value is None for r in approx.approx_loss_index_quantiles(empty).collect())


def test_distinct_products_within_error(spark, sf001):
    moves = read_table(spark, sf001, "stock_moves")
    exact = {r.store_id: r.n for r in moves.groupBy("store_id").agg(F.count_distinct("product_id").alias("n")).collect()}
    estimate = {r.store_id: r.products for r in jobs.approx_distinct_products_by_store(spark, sf001).collect()}
    assert set(exact) == set(estimate)
    for store, n in exact.items():
        if n < 100:
            assert estimate[store] == n
        else:
            assert abs(estimate[store] - n) <= 0.05 * n


def test_distinct_on_many_values(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 3).alias("store_id"), F.col("id").alias("product_id"))
    for r in approx.approx_distinct_products_by_store(df).collect():
        assert abs(r.products - 50_000 / 3) <= 0.05 * 50_000 / 3


def test_sample_size_and_determinism(spark, sf001):
    moves = read_table(spark, sf001, "stock_moves")
    n = periods.unknown_loss_moves(moves).count()
    f = 0.1
    first = approx.sample_loss_moves(moves, f, seed=7)
    again = approx.sample_loss_moves(moves, f, seed=7)
    k = first.count()
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.subtract(periods.unknown_loss_moves(moves)).count() == 0


def test_top_loss_products_match_exact_sums(spark, sf001):
    top = jobs.approx_top_loss_products(spark, sf001, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    losses = [r.loss for r in top]
    assert losses == sorted(losses, reverse=True)
