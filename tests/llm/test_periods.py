from __future__ import annotations

import hashlib
import random

import numpy as np

from shrinklens.llm.periods import collapse_runs, run_digest, scan_lags, split_by_frequency
from shrinklens.llm.text_arrays import mixed


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, kept if the period is its smallest."""
    found = set()
    for lag in range(1, len(words)):
        first = 0
        while first + lag < len(words):
            end = first + lag
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            stretch = words[first:end]
            if len(stretch) >= max(6, 4 * lag):
                smallest = next(p for p in range(1, len(stretch) + 1) if stretch[p:] == stretch[: len(stretch) - p])
                if smallest == lag:
                    found.add((first, end - first, lag))
            first = max(first + 1, end - lag)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed_by_definition(words: list[str]) -> str:
    dropped = {i for start, length, period in runs_by_definition(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    size = rng.choice([0, 5, 8, 30, 80])
    while len(words) < size:
        unit = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([1, 1, 2, 3, 5, 7]))]
        words += (unit * rng.choice([1, 2, 4, 5, 6]))[: rng.randrange(1, 40)]
    return words


def test_runs_match_their_definition():
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(1_500)]
    firsts = np.cumsum([0, *map(len, texts)])
    words = mixed(np.array([w for text in texts for w in text], dtype=np.uint64) + np.uint64(5))
    numbers = np.repeat(np.arange(len(texts)), np.diff(firsts))
    found: list[list] = [[] for _ in texts]
    for first, end in split_by_frequency(words, numbers):
        number = numbers[first]
        found[number] += [(first + start - firsts[number], length, lag) for start, length, lag in scan_lags(words[first:end])]
    assert found == [runs_by_definition(text) for text in texts]
    assert sum(map(len, found)) > 500


def test_very_long_runs_take_linear_memory_and_little_time():
    same = np.full(300_000, 9, dtype=np.uint64)
    assert scan_lags(same) == [(0, 300_000, 1)]
    cycle = mixed(np.arange(300_000, dtype=np.uint64) % np.uint64(60_000))
    assert scan_lags(cycle) == [(0, 300_000, 60_000)]


def test_documents_are_collapsed(spark, make_documents):
    rng = random.Random(5)
    texts = [" \n".join("abcdefghijklmnopqrstu"[w] for w in repetitive(rng)) for _ in range(200)]
    texts += ["né " * 7 + "fin", "a b\tc " * 4, "a b c " * 3, "ab " * 5, "x y x y x y x y y y y y y y"]
    found = {r.doc_id: r for r in collapse_runs(make_documents(texts), keep=["doc_id"]).collect()}
    for number, text in enumerate(texts):
        words = text.split()
        assert [tuple(r) for r in found[number].runs] == runs_by_definition(words), text
        assert found[number].collapsed == collapsed_by_definition(words)


def test_odd_documents(spark, odd_documents):
    clashing = odd_documents.withColumnRenamed("lang", "runs").withColumnRenamed("source", "collapsed")
    found = collapse_runs(clashing, keep=clashing.columns)
    assert found.columns == ["doc_id", "text", "n_chars", "runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == odd_documents.count() and not any(r.runs for r in rows)
    assert {r.doc_id: r.collapsed for r in rows if r.doc_id in (0, 1, 2, 3)} == {0: "", 1: "", 2: "", 3: "same words here"}
    assert collapse_runs(odd_documents.limit(0), keep=["doc_id"]).count() == 0


def test_digest_names_the_longest_run(spark, make_documents):
    text = "a a a a a a . b c b c b c b c . d e d e d e d e"
    row, none = run_digest(collapse_runs(make_documents([text, None]), keep=["doc_id"])).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 7, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"0,6,1\n7,8,2\n16,8,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a . b c . d e").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none)[1:] == (0, None, None, None, None, empty, empty)
