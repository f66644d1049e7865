"""Find benchmark passages in documents through a positional inverted index.

The index holds, for each document, a list of positions for every term that occurs in the
benchmark. A phrase is looked up from its rarest term: that term's positions, shifted by
its place in the phrase, are where the phrase may start, and they are intersected with the
shifted positions of the next rarer term, and so on. Documents are dealt over the tasks, so
each one searches its own part of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import add_text_columns, list_column, written
from .text_arrays import ALPHANUMERIC, LOWER, SpanHasher, word_bounds

WINDOW_WORDS = 13
# Benchmark items looked up in one go; more are looked up in further passes over the index.
BLOCK_ITEMS = 20_000
_MARKS = 1 << 22
_EXPANDED = 1 << 20

MATCHES = "array<struct<start:int,stop:int,item:string>>"


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of benchmark items. Each has its terms, rarest first, and their places."""

    terms: np.ndarray  # sorted distinct term hashes
    ordered: np.ndarray  # windows x window words: index of the term in `terms`, -1 behind the last
    places: np.ndarray  # the term's place in the window
    lengths: np.ndarray
    items: list[list[str]]  # the items that have this window


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    return SpanHasher(LOWER[data]).spans(starts, ends), firsts


def _marked(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(42)).astype(np.int64)


def positional_index(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns of each document with n_words, and the postings of benchmark terms.

    `terms` are hashes of words (digits, ASCII letters in lower case and all non-ASCII
    characters) in ascending order, `positions` their places in the document. Which terms
    are posted is told by a table of 4 MB, however many terms there are: it may let a term
    through that no item has, but never leaves one out.
    """
    hashed = add_text_columns(benchmark, _all_terms, "terms array<bigint>", [])
    found = hashed.select(F.explode("terms").alias("term")).select(F.shiftrightunsigned("term", 42).alias("mark")).distinct()
    marks = np.zeros(_MARKS, dtype=bool)
    marks[found.toPandas()["mark"].to_numpy(np.int64)] = True
    packed = documents.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def make():
        wanted = np.unpackbits(packed.value).astype(bool)

        def postings(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            words, firsts = _words(data, offsets)
            at = np.flatnonzero(wanted[_marked(words)])
            document = np.searchsorted(firsts, at, side="right") - 1
            order = np.lexsort((words[at].view(np.int64), document))
            at, document = at[order], document[order]
            bounds = np.searchsorted(document, np.arange(len(offsets)))
            return [
                pa.array(np.diff(firsts)),
                list_column(words[at].view(np.int64), bounds),
                list_column((at - firsts[document]).astype(np.int32), bounds),
            ]

        return postings

    return add_text_columns(documents, make, "n_words bigint, terms array<bigint>, positions array<int>", keep, text)


def _all_terms():
    def terms(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words, firsts = _words(data, offsets)
        return [list_column(words.view(np.int64), firsts)]

    return terms


def phrases_of(items: pd.DataFrame, frequency: dict[int, int], window: int) -> Phrases:
    """The distinct windows of items (item, terms); an item shorter than a window is one."""
    owners: dict[tuple, dict[str, None]] = {}
    for item, terms in zip(items["item"], items["terms"]):
        terms = [int(t) for t in terms]
        for start in range(max(1, len(terms) - window + 1)) if terms else ():
            owners.setdefault(tuple(terms[start : start + window]), {})[item] = None
    vocabulary = np.unique(np.array([t for w in owners for t in w], dtype=np.int64))
    ordered = np.full((len(owners), window), -1, dtype=np.int64)
    places = np.zeros((len(owners), window), dtype=np.int64)
    for i, terms in enumerate(owners):
        order = sorted(range(len(terms)), key=lambda p: (frequency.get(terms[p], 0), p))
        ordered[i, : len(terms)] = np.searchsorted(vocabulary, [terms[p] for p in order])
        places[i, : len(terms)] = order
    return Phrases(vocabulary, ordered, places, np.array([len(w) for w in owners], dtype=np.int64), [list(o) for o in owners.values()])


def intersect(phrases: Phrases, postings: np.ndarray, stride: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of each match. `postings` are term x stride + place, ascending."""
    windows, starts = [], []
    first = phrases.ordered[:, 0]
    low, high = np.searchsorted(postings, first * stride), np.searchsorted(postings, (first + 1) * stride)
    todo = np.flatnonzero(high > low)
    reach = np.cumsum((high - low)[todo])
    for part in np.split(todo, np.flatnonzero(np.diff(reach // _EXPANDED)) + 1):
        count = (high - low)[part]
        window = np.repeat(part, count)
        within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
        start = postings[np.repeat(low[part], count) + within] - first[window] * stride - phrases.places[window, 0]
        for k in range(1, phrases.ordered.shape[1]):
            term = phrases.ordered[window, k]
            sought = term * stride + start + phrases.places[window, k]
            at = np.searchsorted(postings, sought - slack)
            met = (term < 0) | ((at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= sought + slack))
            window, start = window[met], start[met]
        windows.append(window)
        starts.append(start)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *windows]), np.concatenate([none, *starts])


def _search(index: DataFrame, phrases: Phrases, window: int, slack: int) -> DataFrame:
    """Append the matches of one block of phrases to each document's `matches`."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    schema = index.schema
    n_columns = len(schema) - 1  # matches come last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            terms = batch.column("terms")
            counts = terms.value_lengths().to_numpy(zero_copy_only=False)
            place = batch.column("positions").flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(batch.num_rows), counts)
            # Documents lie one after the other, too far apart for a phrase to span two.
            gap = window + slack + 1
            begins = np.cumsum(np.append(gap, batch.column("n_words").to_numpy() + 2 * gap))
            hashes = terms.flatten().to_numpy()
            known = np.minimum(np.searchsorted(wanted.terms, hashes), max(0, len(wanted.terms) - 1))
            kept = wanted.terms[known] == hashes if len(wanted.terms) else np.zeros(len(hashes), dtype=bool)
            stride = int(begins[-1]) + 2 * gap
            postings = np.sort(known[kept] * stride + begins[document[kept]] + place[kept])
            found, start = intersect(wanted, postings, stride, slack) if len(postings) else (np.zeros(0, int), np.zeros(0, int))
            where = np.searchsorted(begins, start + slack, side="right") - 1
            before = batch.column(n_columns).to_pylist()
            for w, d, s in zip(found.tolist(), where.tolist(), (start - begins[where]).tolist()):
                before[d] += [{"start": s, "stop": s + int(wanted.lengths[w]), "item": item} for item in wanted.items[w]]
            matches = pa.array(before, type=batch.schema.field(n_columns).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_columns], matches], schema=batch.schema)

    return index.mapInArrow(run, schema)


def find_phrases(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    window: int = WINDOW_WORDS,
    slack: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """`keep` columns of every document with n_words and `matches` (start, stop, item), in words.

    `benchmark` has item_id and text. A match is an occurrence of `window` consecutive words
    of an item, or of all its words if it has fewer; an item without words has none. With
    `slack`, it is a proximity match: each word may be up to so many places from where the
    phrase has it. Null texts have no words. Rows stay apart, repeated or not.
    """
    index = written(positional_index(documents, benchmark, keep, text), "positional_index")
    items = add_text_columns(benchmark.withColumn("item", F.col("item_id").cast("string")), _all_terms, "terms array<bigint>", ["item"])
    items = written(items, "benchmark_terms")
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    frequency = written(frequency.join(items.select(F.explode("terms").alias("term")).distinct(), "term"), "term_frequency")
    blocks = -(-items.count() // block_items)
    found = index.withColumn("matches", F.expr(f"cast(array() as {MATCHES})"))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == number)
        rarity = frequency.join(block.select(F.explode("terms").alias("term")).distinct(), "term").toPandas()
        phrases = phrases_of(block.toPandas(), dict(zip(rarity["term"], rarity["count"])), window)
        found = _search(found, phrases, window, slack)
    return found.drop("terms", "positions")


def words_covered(matches: str = "matches") -> Column:
    """How many words of the document lie in any match."""
    return F.expr(
        f"""aggregate(array_sort({matches}), struct(0 as at, 0L as covered),
              (s, m) -> struct(greatest(s.at, m.stop) as at,
                s.covered + greatest(0, m.stop - greatest(s.at, m.start)) as covered),
              s -> s.covered)"""
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """At least a twentieth of the words come from the benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
