"""Find passages that repeat with a period, and collapse each to its first period.

A run of four or more periods holds each of its words at least four times. So a word that is rarer
than that within a segment is in no run and splits the segment; its parts are counted anew,
until no word splits any more. What survives is scanned lag by lag: each lag cuts the segment into
blocks of its own length, and a run shows as neighbouring equal blocks.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_text_columns
from .text_arrays import NOT_BLANK, SpanHasher, mixed, word_bounds

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Splitting only spares the scan work. What hasn't settled after so many turns is scanned as it is.
MOST_TURNS = 100

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_by_frequency(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (first, end) of `words` that may hold runs; `texts` numbers the text of each word."""
    at, segment = np.arange(len(words)), texts
    for _ in range(MOST_TURNS):
        keys = words[at] ^ mixed(segment.astype(np.uint64) + np.uint64(1))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        frequent = counts[which] >= LEAST_PERIODS
        at, segment = at[frequent], segment[frequent]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(segment) != 0)
        segment = np.cumsum(new) - 1
        long_enough = np.bincount(segment)[segment] >= LEAST_WORDS if len(at) else np.zeros(0, dtype=bool)
        at, segment = at[long_enough], segment[long_enough]
        if frequent.all():
            break
    firsts = np.flatnonzero(np.diff(segment, prepend=-1))
    ends = np.append(firsts[1:], len(at))
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(firsts, ends)]


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a segment, by start, then period.

    A run of at least four periods spans two neighbouring pairs of equal blocks. So each lag
    costs one comparison a block, and only such places are followed word by word.
    """
    powers = np.full(len(words) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    # Where the longest run found so far that covers a word ends. Its multiples of period are no runs of their own.
    covered_to = np.zeros(len(words) + 1, dtype=np.int64)
    runs = []
    for lag in range(1, len(words) // LEAST_PERIODS + 1):
        blocks = np.diff(sums[::lag])
        same = blocks[:-1] * powers[lag] == blocks[1:]
        pairs = np.flatnonzero(same[:-1] & same[1:])
        if not len(pairs):
            continue
        breaks = np.flatnonzero(np.diff(pairs) != 1)
        for i, j in zip(np.append(0, breaks + 1), np.append(breaks, len(pairs) - 1)):
            first, end = int(pairs[i]) * lag, (int(pairs[j]) + 3) * lag
            if covered_to[first] >= end:
                continue
            before = max(0, first - lag)
            differs = np.flatnonzero(words[before:first] != words[before + lag : first + lag])
            first = before + int(differs[-1]) + 1 if len(differs) else before
            after = words[end : end + lag]
            differs = np.flatnonzero(after != words[end - lag : end - lag + len(after)])
            end += int(differs[0]) if len(differs) else len(after)
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((first, end - first, lag))
                np.maximum(covered_to[first:end], end, out=covered_to[first:end])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The `keep` columns of every document with its `runs` and its `collapsed` text.

    Words are what ASCII blanks separate. A run is a stretch of at least six words and four
    periods that can't be extended; its period is its smallest. `runs` lists their start (a
    word's number, from 0), length and period, by start and then period. `collapsed` holds
    the words that no run repeats, with a space between them. A null, empty or blank text has
    no runs and collapses to an empty one. Each text is handled whole, where it lies.
    """

    def make():
        def collapse(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            starts, ends, first_words = word_bounds(data, offsets, NOT_BLANK)
            words = SpanHasher(data).spans(starts, ends)
            texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first_words))
            found: list[list] = [[] for _ in range(len(offsets) - 1)]
            kept = np.ones(len(words), dtype=bool)
            for first, end in split_by_frequency(words, texts):
                for start, length, period in scan_lags(words[first:end]):
                    start += first
                    kept[start + period : start + length] = False
                    number = texts[start]
                    found[number].append({"start": start - int(first_words[number]), "length": length, "period": period})
            whole = data.tobytes()
            collapsed = [
                b" ".join(compress(whole[a:b].split(), kept[i:j])).decode()
                for a, b, i, j in zip(offsets, offsets[1:], first_words, first_words[1:])
            ]
            return [pa.array(found, _RUNS), pa.array(collapsed, pa.string())]

        return collapse

    fields = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return add_text_columns(documents, make, fields, keep, text)


def run_digest(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period. Without a
    run its columns are null.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as shortest, r.start as start, r.period as period)))")
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return collapsed.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        (-F.col("_longest.shortest")).alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * -_longest.shortest div _longest.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
