"""Jobs over the standard corpus tables, one function per published result.

Each takes the session and the folder with `documents.parquet` and its sister tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import written
from .bpe import encode_texts
from .licences import find_licences
from .mixing import in_training_order, mix
from .neighbours import nearest
from .phrases import contaminated, find_phrases, words_covered
from .ppm import score_texts
from .repeats import remove_repeats
from .secrets import find_secrets, span_text
from .simhash import near_duplicates
from .toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_remainder(divisor: int):
    """Remainder that deals documents to folds by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % divisor


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from the fit."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(id_remainder(4) != 2)
    model = fit_toxicity(documents, labels)
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (3-word shingles, 2 bits)."""
    found = near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of 1.5 epochs takes and when, in training order."""
    documents = read(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix(documents).select("doc_id", "size", "source_size", "target", "taken", "position", "repeat_position")
    return in_training_order(written(mixed, "mix"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those of known form, and all spans."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    base = F.sha2(span_text("filter(secrets, s -> s.kind <> 'entropy')"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, span_text("secrets").alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = find_phrases(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct("matches.item"))
    return (
        found.select("doc_id", "n_words", words_covered().alias("n_hit"), items.alias("items"))
        .withColumn("contaminated", contaminated())
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            "contaminated",
        )
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by a model of four fifths of them, with a word-count baseline."""
    documents = read(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", id_remainder(5) == 1)
    return score_texts(documents, documents.where("not held_out"), keep=["doc_id", "held_out"])


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere, too."""
    cut = remove_repeats(read(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for one in twenty of the embeddings."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read(spark, folder, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to.

    `vocabulary` is the path of a tokenizer file; the default is `word_bpe_49k.json` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        rules = file.read()
    encoded = encode_texts(read(spark, folder, "documents"), rules, keep=["doc_id"])
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
