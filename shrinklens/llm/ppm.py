"""Score texts by prediction by partial matching over bytes.

The model is a trie of byte contexts with counts from the training texts. A byte is
predicted from the longest context that was seen. If it never followed that context, the
probability of an escape is charged and the next shorter context is asked, without the
bytes that the longer one has already ruled out (symbol exclusion). An escape is as likely
as half a count for each byte that is still open (method D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .batches import add_text_columns, list_column, written
from .text_arrays import LOWER, NOT_BLANK, SpanHasher, text_pieces, word_bounds

ORDER = 5
# Neither byte occurs in UTF-8: one stands before a text, as its first bytes' context, one behind it.
_START, _END = 0xFE, 0xFF
_SYMBOLS = 256
# Contexts that one pass of scoring holds in memory; a larger trie is scored in more passes.
PASS_GRAMS = 1_500_000
# Words whose counts every task holds; the counts of the others are joined.
COMMON_WORDS = 1 << 19
_HELD_ROWS = 3 << 19
# Each byte takes about a hundred bytes of memory while it is counted or scored.
SCORED_BYTES = 1 << 20


@dataclass(frozen=True)
class ContextTrie:
    """Counts of byte strings, by length from 1. The last byte is in the lowest 8 bits.

    `contexts`, `totals` and `distinct` describe what followed each string of `order`
    bytes; `open_totals` is a context's total without the bytes that followed the next
    longer context, by that longer one.
    """

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    distinct: list[np.ndarray]
    open_totals: list[np.ndarray]


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, and its end, with the `order` bytes before it; and each text's first."""
    rows = len(offsets) - 1
    row = np.arange(rows)
    padded = np.full(len(data) + rows * (order + 1), _START, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(row * (order + 1) + order, np.diff(offsets))] = data
    padded[offsets[1:] + row * (order + 1) + order] = _END
    grams = np.zeros(len(padded), dtype=np.int64)
    for back in range(order + 1):
        grams[back:] |= padded[: len(padded) - back].astype(np.int64) << (8 * back)
    return grams[padded != _START], offsets + np.arange(rows + 1)


def build_trie(grams: np.ndarray, counts: np.ndarray, root: np.ndarray, order: int = ORDER) -> ContextTrie:
    """The trie of the given longest strings; `root` counts all single bytes of the training texts."""
    by_length = [(np.flatnonzero(root), root[root > 0])]
    for length in range(2, order + 2):
        strings, place = np.unique(grams & ((1 << (8 * length)) - 1), return_inverse=True)
        by_length.append((strings, np.bincount(place, weights=counts, minlength=len(strings)).astype(np.int64)))
    contexts, totals, distinct, open_totals = [], [], [], []
    for length, (strings, times) in enumerate(by_length):
        context, place = np.unique(strings >> 8, return_inverse=True)
        contexts.append(context)
        totals.append(np.bincount(place, weights=times, minlength=len(context)))
        distinct.append(np.bincount(place, minlength=len(context)))
        if length:
            shorter, shorter_times = by_length[length - 1]
            after = shorter_times[np.searchsorted(shorter, strings & ((1 << (8 * length)) - 1))]
            below = context & ((1 << (8 * (length - 1))) - 1)
            ruled_out = np.bincount(place, weights=after, minlength=len(context))
            open_totals.append(totals[length - 1][np.searchsorted(contexts[length - 1], below)] - ruled_out)
        else:
            open_totals.append(np.zeros(len(context)))
    return ContextTrie([s for s, _ in by_length], [t for _, t in by_length], contexts, totals, distinct, open_totals)


def _find(among: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Where each value is in a sorted array; -1 if it isn't."""
    if not len(among):
        return np.full(len(sought), -1)
    at = np.minimum(np.searchsorted(among, sought), len(among) - 1)
    return np.where(among[at] == sought, at, -1)


def log_probabilities(trie: ContextTrie, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 of the probability of each string's last byte after the bytes before it."""
    result = np.zeros(len(grams))
    todo = np.arange(len(grams))
    longer = np.full(len(grams), -1)  # the next longer context, if it was seen
    for k in range(order, -1, -1):
        here = grams[todo]
        context = _find(trie.contexts[k], (here >> 8) & ((1 << (8 * k)) - 1))
        symbol = _find(trie.grams[k], here & ((1 << (8 * (k + 1))) - 1))
        seen, narrowed = context >= 0, longer >= 0
        if not seen.any():
            continue
        total, escapes = trie.totals[k][context], trie.distinct[k][context].astype(float)
        if k < order:
            total = np.where(narrowed, trie.open_totals[k + 1][longer] if len(trie.open_totals[k + 1]) else 0, total)
            escapes -= np.where(narrowed, trie.distinct[k + 1][longer] if len(trie.distinct[k + 1]) else 0, 0)
        found = symbol >= 0
        charged = seen & (total > 0)
        share = np.where(found, trie.counts[k][symbol] - 0.5, 0.5 * escapes)[charged] / total[charged]
        result[todo[charged]] += np.log10(share)
        todo, longer = todo[~found], context[~found]
    unseen = _SYMBOLS - (trie.distinct[0][0] if len(trie.distinct[0]) else 0)
    result[todo] -= np.log10(max(1, unseen))
    return result


def text_scores(score: Callable[[np.ndarray], np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum over each text of what `score` gives for its byte strings, each distinct one asked once."""
    grams, firsts = byte_grams(data, offsets)
    values = np.empty(len(grams))
    # Sort short codes of the strings with their positions: as many bits a byte as there are different bytes.
    rank = np.cumsum(np.bincount(np.append(grams & 255, _START), minlength=_SYMBOLS) > 0) - 1
    bits = int(rank[-1]).bit_length()
    codes = np.zeros(len(grams), dtype=np.uint64)
    for back in range(ORDER + 1):
        codes |= rank[(grams >> (8 * back)) & 255].astype(np.uint64) << np.uint64(bits * back)
    room = min(22, 64 - bits * (ORDER + 1))
    for start in range(0, len(grams), 1 << room):
        part = codes[start : start + (1 << room)]
        packed = np.sort((part << np.uint64(room)) | np.arange(len(part), dtype=np.uint64))
        place = start + (packed & np.uint64((1 << room) - 1)).view(np.int64)
        packed >>= np.uint64(room)
        first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
        values[place] = np.repeat(score(grams[place[first]]), np.diff(np.append(first, len(part))))
    return np.add.reduceat(values, firsts[:-1])  # every text has its end, so none is empty


def corpus_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word hash (kind 0) and each byte string (kind 1) occurs, as (kind, code, n)."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

        def summed(kind: int) -> tuple[np.ndarray, np.ndarray]:
            codes, counts = (np.concatenate(part) for part in zip(*held[kind]))
            codes, place = np.unique(codes, return_inverse=True)
            return codes, np.bincount(place, weights=counts).astype(np.int64)

        def rows(kind: int) -> pa.RecordBatch:
            codes, counts = summed(kind)
            held[kind].clear()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), kind, np.int32)), pa.array(codes), pa.array(counts)], ["kind", "code", "n"])

        for batch in batches:
            for _, _, data, offsets in text_pieces(batch, "text", SCORED_BYTES):
                starts, ends, _ = word_bounds(data, offsets, NOT_BLANK)
                words = SpanHasher(LOWER[data]).spans(starts, ends).view(np.int64)
                for kind, codes in ((0, words), (1, byte_grams(data, offsets)[0])):
                    held[kind].append(np.unique(codes, return_counts=True))
                    if sum(len(c) for c, _ in held[kind]) > _HELD_ROWS:
                        yield rows(kind)
        for kind in held:
            if held[kind]:
                yield rows(kind)

    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "kind int, code bigint, n bigint").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def _passes(grams: DataFrame, n_grams: int, n_root: np.ndarray) -> Iterator[tuple[np.ndarray, ContextTrie]]:
    """Tries of bounded size. Each holds all contexts whose last byte it owns, so no context is split."""
    passes = -(-n_grams // PASS_GRAMS) or 1
    owner = np.arange(_SYMBOLS) % passes
    for number in range(passes):
        part = grams.where(F.shiftright("code", 8).bitwiseAND(F.lit(255)) % passes == number).select("code", "n").toArrow()
        yield owner == number, build_trie(part.column("code").to_numpy(), part.column("n").to_numpy(), n_root)


def score_texts(documents: DataFrame, training: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns of every document with its log10 probability and a word-count baseline.

    Adds n_tokens (words and one end), n_known (of those seen in `training`), train_tokens,
    `base_score` (log10 probability by smoothed word counts, A to Z in lower case) and
    `score` (log10 probability of the bytes and the end by the context trie). Both learn
    from all of `training`. A null text is empty and costs its end. Without training texts
    every byte has the same probability.
    """
    context = documents.sparkSession.sparkContext
    counts = written(corpus_counts(training, text), "corpus_counts")
    words, grams = counts.where("kind = 0"), counts.where("kind = 1")
    n_texts = training.count()
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = known[0] + n_texts, known[1] + (n_texts > 0)
    floor = train_tokens + 0.5 * (vocabulary + 1)

    # the highest counts, down to the one at which the table would grow too long
    spread = words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    fits = spread["n"][spread["words"].cumsum() <= COMMON_WORDS]
    least = int(fits.min()) if len(fits) else 1 << 62
    table = words.where(F.col("n") >= least).select("code", "n").toArrow().sort_by("code")
    common = context.broadcast((table["code"].to_numpy(), table["n"].to_numpy()))
    del table

    def make_words():
        codes, times = common.value

        def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            starts, ends, firsts = word_bounds(data, offsets, NOT_BLANK)
            hashes = SpanHasher(LOWER[data]).spans(starts, ends).view(np.int64)
            at = _find(codes, hashes)
            rare = np.flatnonzero(at < 0)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            value = np.log10((np.append(times, 0)[at] + 0.5) / floor)
            value[rare] = 0
            sums = np.bincount(row, weights=value, minlength=len(offsets) - 1).astype(float)  # whole numbers if there is no word
            n_common = np.bincount(row[at >= 0], minlength=len(offsets) - 1)
            return [pa.array(np.diff(firsts)), pa.array(n_common), pa.array(sums), list_column(hashes[rare], np.searchsorted(rare, firsts))]

        return score

    root = grams.groupBy(F.col("code").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n"), F.count("*").alias("grams")).toPandas()
    n_root = np.zeros(_SYMBOLS, dtype=np.int64)
    n_root[root["byte"].to_numpy(np.int64)] = root["n"]

    # Every pass reads the texts anew and ends before the next begins, so a task holds one trie at a time.
    row = F.monotonically_increasing_id().alias("_row")
    texts = written(documents.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])], row), "texts")
    sums = []
    for owned, trie in _passes(grams, int(root["grams"].sum()), n_root):
        shared = context.broadcast((owned, trie))
        sums.append(written(add_text_columns(texts, _trie_scorer(shared), "_score double", ["_row"], text, SCORED_BYTES), "trie_scores"))
        shared.destroy()
    fields = "_words bigint, _common bigint, _sum double, _rare array<bigint>"
    scored = written(add_text_columns(texts, make_words, fields, [*keep, "_row"], text), "word_scores")

    rare = scored.select("_row", F.explode("_rare").alias("code")).join(words.where(F.col("n") < least).select("code", "n"), "code", "left")
    value = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(floor))
    rare = rare.groupBy("_row").agg(F.sum(value).alias("_rare_sum"), F.count("n").alias("_rare_known"))
    scores = reduce(DataFrame.union, sums).groupBy("_row").agg(F.sum("_score").alias("_score"))
    end = float(np.log10((n_texts + 0.5) / floor))
    return scored.join(rare, "_row", "left").join(scores, "_row").select(
        *[f"`{c}`" for c in keep],
        (F.col("_words") + 1).alias("n_tokens"),
        (F.col("_common") + F.coalesce("_rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("_sum") + F.coalesce("_rare_sum", F.lit(0.0)) + end).alias("base_score"),
        F.col("_score").alias("score"),
    )


def _trie_scorer(shared):
    def make():
        owned, trie = shared.value

        def score(grams: np.ndarray) -> np.ndarray:
            mine = owned[(grams >> 8) & 255]
            result = np.zeros(len(grams))
            result[mine] = log_probabilities(trie, grams[mine])
            return result

        return lambda data, offsets: [pa.array(text_scores(score, data, offsets))]

    return make
