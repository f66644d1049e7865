"""Each cleaning stage on small documents: planted rows go or change, all others stay as they are."""

from __future__ import annotations

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"question{i}" for i in range(20))
CLASHING = ("secrets", "score", "predicted", "matches", "row", "name", "content", "n_hit")


@pytest.fixture()
def folder(spark, workdir):
    """Benchmark and labels as the stages read them. The insults are made up."""
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir


def documents(spark, rows):
    """Rows of (doc_id, text) with columns whose names the operators use, too."""
    extra = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *["kept"] * len(CLASHING)) for i, t in rows], f"doc_id bigint, text string, {extra}")


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[c] == "kept" for r in rows for c in CLASHING)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_benchmark_text_goes_with_or_without_an_id(spark, folder):
    clean = [(1, "plain words about something else"), (2, None), (3, ""), (None, "no id and clean"), (4, "shares its id")]
    bad = [(5, f"see {PASSAGE} there"), (None, PASSAGE), (4, PASSAGE)]
    assert kept(corpus_pipeline.drop_benchmark_text, spark, documents(spark, clean + bad), folder) == sorted(clean, key=repr)


def test_secrets_are_cut_and_all_documents_stay(spark, folder):
    rows = [(1, "password = abc123xyz é"), (None, "nothing"), (2, None), (2, None)]
    expected = sorted([(1, "[removed] é"), *rows[1:]], key=repr)
    assert kept(corpus_pipeline.cut_secrets, spark, documents(spark, rows), folder) == expected


def test_toxic_documents_go(spark, folder):
    words = [f"word{i}" for i in range(30)]
    texts = [(i, " ".join(words[(i * k) % 30] for k in range(1, 9)) + (" you vile grobnik" if i % 5 == 0 else " have a good day")) for i in range(200)]
    left = kept(corpus_pipeline.drop_toxic, spark, documents(spark, [*texts, (None, "good day")]), folder)
    assert left == sorted([*[t for t in texts if t[0] % 5], (None, "good day")], key=repr)


def test_one_of_each_group_of_copies_stays(spark, folder):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(7, long), (3, long), (9, long + " end"), (4, "quite another text with words of its own")]
    left = kept(corpus_pipeline.keep_one_of_each, spark, documents(spark, rows), folder)
    assert (3, long) in left and (4, rows[3][1]) in left and (7, long) not in left
