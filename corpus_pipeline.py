"""Clean and mix a text corpus in five stages, each over all that the one before has kept.

`run(spark, folder)` applies the stages to `documents.parquet` in the folder. Each stage
takes the session, the documents so far and the folder, and all but the last return the
columns of documents. Rows without a doc_id are cleaned like any other; the near-duplicate
stage treats them as separate documents unless their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinklens.llm.batches import written
from shrinklens.llm.jobs import id_remainder, read
from shrinklens.llm.mixing import each_pass, in_training_order, mix
from shrinklens.llm.phrases import contaminated, find_phrases, words_covered
from shrinklens.llm.secrets import find_secrets, remove_secrets
from shrinklens.llm.simhash import near_duplicates
from shrinklens.llm.toxicity import fit_toxicity, score_toxicity

SHINGLE_WORDS = 3
MOST_BITS = 2


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text, so that no column can clash with what an operator adds."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    labels = read(spark, sf_dir, "labels").where(id_remainder(4) != 2)
    model = fit_toxicity(docs, labels)
    return score_toxicity(_whole_rows(docs), model, keep=["row"]).where("predicted = 0").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    found = near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)
    repeated = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return kept.withColumn("_content", F.xxhash64("text")).dropDuplicates(["doc_id", "_content"]).drop("_content")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more occurs in benchmark items."""
    # A document is known by its id, which may be missing or shared, and its text.
    named = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("content")).alias("name"))
    found = find_phrases(named, read(spark, sf_dir, "benchmark"), keep=["name"])
    hits = found.where(F.size("matches") > 0).withColumn("n_hit", words_covered()).where(contaminated())
    hits = hits.select(F.col("name.doc_id").alias("hit_id"), F.col("name.content").alias("hit_content")).distinct()
    same = docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs["text"]) == hits["hit_content"])
    return docs.join(hits, same, "left_anti")


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    cleaned = remove_secrets(find_secrets(_whole_rows(docs)))
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per pass over a document, in training order, with its position and words taken."""
    return in_training_order(written(each_pass(mix(docs)), "mix"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scan", cut_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`; each one's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
