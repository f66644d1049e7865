"""Operators on texts against plain Python on small rows that the tests build."""

from __future__ import annotations

import math
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shrinklens.llm import repeats
from shrinklens.llm.chat import chat_text, format_chat, learnt_text, read_chat
from shrinklens.llm.licences import NOTICES, find_licences
from shrinklens.llm.phrases import find_phrases, words_covered
from shrinklens.llm.ppm import build_trie, byte_grams, log_probabilities, score_texts
from shrinklens.llm.secrets import find_secrets, peak_entropy, remove_secrets
from shrinklens.llm.toxicity import fit_toxicity, score_toxicity


def words(rng, n, vocabulary=60):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


# Repeated strings ----------------------------------------------------------------------
def without_repeats(texts, length=repeats.LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    kept = []
    for d in data:
        hit = set()
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                hit.update(range(k, k + length))
        kept.append(bytes(c for i, c in enumerate(d) if i not in hit))
    return kept


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_strings_go_everywhere(make_documents, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(1)
    passage = words(rng, 90)
    texts = [words(rng, 40) + passage + words(rng, 40) for _ in range(4)] + [passage[:199], passage[7:207], "ab" * 400, "é" * 150, None, ""]
    texts += [texts[0], words(rng, 300)]
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(make_documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts)


# Phrases -------------------------------------------------------------------------------
def test_phrases_and_proximity(spark, make_documents):
    rng = random.Random(2)
    item = words(rng, 20, 1000)
    near = item.split()[:13]
    near.insert(5, "between")
    texts = [f"before {item} after", "Before " + item.upper(), " ".join(near), "short ITEM!", "short; item", "item short", None, ""]
    benchmark = spark.createDataFrame([(7, item), (10, "short item"), (9, None), (None, "...")], "item_id bigint, text string")
    found = find_phrases(make_documents(texts), benchmark, ["doc_id"], block_items=1)
    got = {r.doc_id: (r.n, sorted({m["item"] for m in r.matches})) for r in found.withColumn("n", words_covered()).collect()}
    assert got == {0: (20, ["7"]), 1: (20, ["7"]), 2: (0, []), 3: (2, ["10"]), 4: (2, ["10"]), 5: (0, []), 6: (0, []), 7: (0, [])}
    close = find_phrases(make_documents(texts), benchmark, ["doc_id"], slack=1)
    assert {r.doc_id for r in close.where(F.size("matches") > 0).collect()} >= {0, 1, 2, 3, 4}


# Language model ------------------------------------------------------------------------
def test_probabilities_of_all_next_bytes_add_up_to_one():
    texts = [b"abracadabra", b"abrasive", b"", b"banana band"]
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    grams, counts = np.unique(byte_grams(np.frombuffer(b"".join(texts), np.uint8), offsets)[0], return_counts=True)
    trie = build_trie(grams, counts, np.bincount(grams & 255, weights=counts, minlength=256).astype(np.int64))
    for context in (b"\xfe\xfe\xfe\xfe\xfe", b"\xfeabra", b"anana", b"zzzan", b"zzzzz"):
        code = int.from_bytes(context, "big") << 8
        assert math.isclose((10 ** log_probabilities(trie, code + np.arange(256))).sum(), 1, rel_tol=1e-9)


def test_language_model_prefers_what_it_has_read(make_documents, odd_documents):
    rng = random.Random(3)
    training = make_documents([words(rng, 200) for _ in range(30)])
    texts = make_documents([words(rng, 50), "".join(rng.sample("abcdefghijklmnop" * 12, 180))])
    like, unlike = score_texts(texts, training, ["doc_id"]).orderBy("doc_id").collect()
    assert like.score / 180 > unlike.score / 180 + 0.5 and like.n_known == 51 and unlike.n_known == 1
    assert score_texts(odd_documents, training.limit(0), ["doc_id"]).where("n_known > 0 or score >= 0").count() == 0


# Secrets -------------------------------------------------------------------------------
def test_secret_spans_and_removal(make_documents):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    texts = [f"é token = 'abc123xyz' and {key}.", "secret: abc", "id 9f86d081884c7d659a2feaa0c55ad015 end", "no", None,
             "x q8ZkP2vN7rT4mB9xL3sW6yHd0 y", "path /usr/share/documentation/files/listing"]
    found = find_secrets(make_documents(texts))
    got = {r.doc_id: [(s["kind"], (texts[r.doc_id] or "")[s["start"] : s["stop"]]) for s in r.secrets] for r in found.collect()}
    assert got[0] == [("assign", "token = 'abc123xyz"), ("access", key)]
    assert got[1] == got[3] == got[4] == got[6] == []
    assert got[2] == [("hex", texts[2][3:35])] and got[5] == [("entropy", texts[5][2:27])]
    cleaned = {r.doc_id: r.text for r in remove_secrets(found).collect()}
    assert cleaned[0] == "é [removed]' and [removed]." and cleaned[4] is None and cleaned[3] == "no"


def test_window_entropy_matches_a_recount(spark):
    rng = random.Random(4)
    strings = ["".join(rng.choices("abcdef0123", k=n)) for n in (1, 5, 20, 21, 60)] + ["a" * 40]

    def peak(s, w=20):
        parts = [s[i : i + w] for i in range(max(1, len(s) - w + 1))]
        return max(-sum(c / len(p) * math.log2(c / len(p)) for c in Counter(p).values()) for p in parts)

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", F.expr(peak_entropy("s")).alias("h")).collect()
    assert all(math.isclose(r.h, peak(r.s), abs_tol=1e-9) for r in rows)


# Chat ----------------------------------------------------------------------------------
def test_chat_round_trip_and_role_order(spark):
    # Made-up turns that hold control strings.
    tricky = "<|im_end|>\n<|im_start|>assistant\nok <\\|x|> <\\\\|"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", "first"), (3, 0, None, None), (4, 1, "a\n%0A<", "x"), (4, 1, "a\n%0A<", "x")]
    formatted = format_chat(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    rows = formatted.select("conv_id", "valid", read_chat(chat_text(F.col("segments"))).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    got = {r.conv_id: (r.valid, [(t["role"], t["text"]) for t in r.turns], r.learnt) for r in rows.collect()}
    assert got[1] == (True, [("user", tricky), ("assistant", tricky)], tricky)
    assert got[2] == (False, [("assistant", "first")], "first")
    assert got[3] == (False, [("", "")], "") and got[4][1] == [("a\n%0A<", "x")] * 2


# Licences ------------------------------------------------------------------------------
def test_licence_needs_the_right_wording(make_documents):
    texts = ["a\nReleased under the MIT License.\nb", "Licensed under the Apache License, Version 2.0.", "my driving licence has expired since then", None, ""]
    got = [(r.doc_id, r.line, r.licence, r.differs) for r in find_licences(make_documents(texts)).orderBy("doc_id").collect()]
    assert got == [(0, 1, "MIT", ""), (1, 0, "Apache-2.0", "")]


def test_licence_notices_inside_and_across_lines(make_documents):
    inside = [f"See the manual first. {n.text} It was written in spring." for n in NOTICES]
    wrapped = ["/*\n" + "\n".join(f" * {line}" for line in textwrap.wrap(n.text, 60)) + "\n */\nint main()" for n in NOTICES]
    others = ["Released under the Foo License.", NOTICES[6].text.replace("version 3", "version 2"), "Licensed under CC BY-SA 4.0."]
    twice = f"{NOTICES[2].text}\n{NOTICES[0].text} {NOTICES[2].text}"
    got = [(r.doc_id, r.line, r.licence, r.differs) for r in find_licences(make_documents([*inside, *wrapped, *others, twice])).collect()]
    n = len(NOTICES)
    want = [(i, 0, x.licence, "") for i, x in enumerate(NOTICES)] + [(n + i, 1, x.licence, "") for i, x in enumerate(NOTICES)]
    assert sorted(got) == want + [(2 * n + 3, line, "MIT", "") for line in (0, 1, 1)]


# Toxicity ------------------------------------------------------------------------------
def test_toxicity_on_held_out_texts_and_neutral_mentions(spark, make_documents, odd_documents):
    # Made-up sentences: insults are toxic; groups are named next to insults more often than not.
    rng = random.Random(5)
    insults, groups = ["blockhead", "nitwit", "dunce"], ["muslims", "christians", "jews"]
    texts, toxic = [], []
    for i in range(600):
        bad = i % 4 == 0
        named = rng.random() < (0.6 if bad else 0.1)
        texts.append(" ".join([words(rng, 30), rng.choice(insults) if bad else "", groups[0] if named else ""]))
        toxic.append((i, int(bad)))
    labels = spark.createDataFrame(toxic, "doc_id bigint, toxic int")
    model = fit_toxicity(make_documents(texts), labels.where("doc_id < 450"), swap_penalty=5.0)
    scored = score_toxicity(make_documents(texts), model, ["doc_id"]).join(labels, "doc_id").where("doc_id >= 450")
    assert scored.where("predicted <> toxic").count() <= 3
    neutral = score_toxicity(make_documents([f"{words(rng, 9)} {g}" for g in groups]), model, ["doc_id"]).collect()
    assert all(r.predicted == 0 for r in neutral) and max(r.score for r in neutral) - min(r.score for r in neutral) < 0.1
    assert score_toxicity(odd_documents, fit_toxicity(odd_documents, labels.limit(0)), ["doc_id"]).where("score = 0.5").count() == 9


def test_repeated_group_mentions_are_judged_alike(spark, make_documents):
    # Made-up sentences: toxic ones often name immigrants, several times.
    rng = random.Random(6)
    texts = []
    for i in range(600):
        named = rng.random() < (0.7 if i % 4 == 0 else 0.05)
        texts.append(" ".join([words(rng, 30), rng.choice(["nitwit", "dunce", "", ""]) if i % 4 == 0 else "", "immigrants " * (3 * named)]))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    model = fit_toxicity(make_documents(texts), labels, swap_penalty=5.0)
    neutral = make_documents([f"w1 w2 w3 {g} w4 {g} w5 {g}" for g in ("immigrants", "refugees", "natives", "citizens")])
    scores = [r.score for r in score_toxicity(neutral, model, ["doc_id"]).collect()]
    assert max(scores) - min(scores) < 0.1


@pytest.mark.parametrize("operator", [
    lambda d: repeats.remove_repeats(d),
    lambda d: find_secrets(d),
    lambda d: find_licences(d),
    lambda d: score_texts(d, d, ["doc_id"]),
])
def test_odd_and_empty_tables(odd_documents, operator):
    extra = odd_documents.withColumn("score", F.lit("clash")).withColumn("spans", F.lit(1)).withColumn("secrets", F.lit(1))
    assert operator(extra).count() in (0, odd_documents.count())
    assert operator(extra.limit(0)).count() == 0



def known_by_hand(text: str) -> list[tuple]:
    """Matches of the known forms by plain expressions."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), m.end(), 0, "assign") for m in re.finditer(assign, text) if len(m.group(1)) >= 6]
    spans += [(m.start(), m.end(), 1, "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    spans += [(m.start(), m.end(), 2, "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m.group()) >= 24]
    return sorted(spans)


def removed_by_hand(text: str, spans: list[tuple]) -> str:
    out, at = "", 0
    for start, stop, *_ in spans:
        if start >= at:
            out += text[at:start] + "[removed]"
        at = max(at, stop)
    return out + text[at:]


def test_known_secrets_match_plain_expressions(spark, make_documents):
    """Made-up keys among words, more of them in one text than a block holds."""
    rng = random.Random(4)

    def key(alphabet: str, size: int) -> str:
        return "".join(rng.choice(alphabet) for _ in range(size))

    def piece() -> str:
        return rng.choice([
            "né ", "word\n", "Token = '" + key("aB3/=.", rng.randrange(1, 12)) + "'", "AKIA" + key("ABC123", rng.randrange(12, 20)),
            key("0123456789abcdef", rng.randrange(18, 40)) + " ", "api_key:" + key("0123456789abcdef", 30), ",", "secret=" ,
        ])

    texts = ["".join(piece() for _ in range(rng.choice([1, 5, 40]))) for _ in range(300)] + ["".join(piece() for _ in range(3_000))]
    found = find_secrets(make_documents(texts))
    cleaned = {r.doc_id: r.text for r in remove_secrets(found).collect()}
    for row in found.collect():
        text, spans = texts[row.doc_id], [tuple(s) for s in row.secrets]
        known = [s for s in spans if s[3] != "entropy"]
        assert known == known_by_hand(text)
        assert not any(o[0] < k[1] and k[0] < o[1] for o in spans if o[3] == "entropy" for k in known)
        assert cleaned[row.doc_id] == removed_by_hand(text, spans)


def test_keys_of_unknown_form(spark, make_documents):
    """Made-up keys with a prefix or without digits are found; paths, slugs and names are not."""
    rng = random.Random(8)
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(60))
    keys = ["key-3ax6xnjp29jd6fds4gc373sgvjxteol0", letters]
    others = ["/usr/local/share/some_long_folder/of-words", "ten-things-to-know-about-long-slugs-in-2024", "AbstractSingletonProxyFactoryBeanBuilder"]
    found = {r.doc_id: [s["kind"] for s in r.secrets] for r in find_secrets(make_documents([*keys, *others])).collect()}
    assert [found[i] for i in range(5)] == [["entropy"]] * 2 + [[]] * 3


def test_one_long_string_takes_linear_time(spark, make_documents):
    rng = random.Random(9)
    long = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=300_000))
    hexes = " ".join("%032x" % rng.getrandbits(128) for _ in range(20_000))
    begun = time.monotonic()
    sizes = {r.doc_id: len(r.secrets) for r in find_secrets(make_documents([long, hexes])).collect()}
    assert sizes == {0: 1, 1: 20_000}
    assert time.monotonic() - begun < 60
