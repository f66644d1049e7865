from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from texts, or from (doc_id, text) pairs."""

    def make(texts, source=lambda i: f"s{i % 3}"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, source(n), None) for n, (i, t) in enumerate(pairs)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


# Null, empty, blank, repeated and very long texts; a repeated id and a missing one.
ODD = [(0, None), (1, ""), (2, " \n\t"), (3, "same words here"), (4, "same words here"), (5, "é" * 50_000), (6, "x"), (6, "x"), (None, "no id")]


@pytest.fixture()
def odd_documents(make_documents):
    return make_documents(ODD)
