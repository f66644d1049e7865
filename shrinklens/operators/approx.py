"""Approximate and sampled summaries for quick chain-wide estimates.

All of them are single aggregations with mergeable partial states (quantile digests,
HLL sketches, sums), so they cost one pass over their input and a tiny shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import signed_move_value
from ..rules import RULES, Rules
from . import periods

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): relative standard error about 1.04 / sqrt(2 ** 14) = 0.8%,
# and small sets are held as exact coupon lists.
HLL_LG_K = 14


def approx_loss_index_quantiles(store_mart_full: DataFrame, quantiles=DEFAULT_QUANTILES) -> DataFrame:
    """Approximate quantiles of the stores' current loss-to-sales index, one row per q."""
    values = store_mart_full.select("store_id", "index_cur").where(F.col("index_cur").isNotNull()).distinct()
    digest = values.agg(F.percentile_approx("index_cur", list(quantiles), QUANTILE_ACCURACY).alias("values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return digest.select(F.posexplode(qs).alias("pos", "q"), "values").select(
        "q", F.element_at("values", F.col("pos") + 1).alias("value")
    )


def approx_distinct_products_by_store(moves: DataFrame) -> DataFrame:
    """Estimated number of distinct products moved per store, from HLL sketches."""
    return moves.groupBy("store_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", HLL_LG_K)).cast("bigint").alias("products")
    )


def top_loss_products(
    moves: DataFrame, eligible: DataFrame, products: DataFrame, as_of, k: int = 20, rules: Rules = RULES
) -> DataFrame:
    """Products carrying the most unknown loss across all stores over the look-back.

    The per-product sum is exact (one partially aggregated shuffle on product_id); the
    number of stores involved is estimated with an HLL sketch. The top k come from a
    per-partition top-k merge, never a global sort of all products.
    """
    rows = periods.lookback_moves(periods.unknown_loss_moves(moves, rules), as_of, rules)
    per_product = rows.groupBy("product_id").agg(
        F.sum(signed_move_value()).alias("loss"),
        F.count(F.lit(1)).alias("moves"),
        F.hll_sketch_estimate(F.hll_sketch_agg("store_id", HLL_LG_K)).cast("bigint").alias("stores"),
    )
    ranked = (
        per_product.join(periods.eligible_ids(eligible), "product_id")
        .where(F.col("loss").isNotNull())
        .orderBy(F.col("loss").desc(), F.col("product_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("loss").desc(), F.col("product_id").asc())
    return (
        ranked.join(products.select("product_id", "product_name"), "product_id", "left")
        .withColumn("rank", F.row_number().over(order))
        .select("rank", "product_id", "product_name", "loss", "moves", "stores")
    )


def sample_loss_moves(moves: DataFrame, fraction: float = 0.01, seed: int = 42, rules: Rules = RULES) -> DataFrame:
    """A Bernoulli sample of the unknown-loss movements: each row kept with probability `fraction`.

    A hash of the seed, the row's file and its place in the file decides, so the same
    files, fraction and seed give the same sample however Spark splits the files. `moves`
    must be read from Parquet files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chosen = moves.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
    return periods.unknown_loss_moves(chosen, rules)
