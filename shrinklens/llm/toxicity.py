"""Toxicity classifier that judges group mentions alike.

A logistic regression over the words of a document and their beginnings. Its loss has a counterfactual term:
each labelled sentence that names a group is scored again with the group's term swapped
for every other term of the same kind, and differences between the scores are penalised.
A term that only happens to stand near insults then carries no weight of its own, so
neutral mentions are not rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_text_columns, list_column, written
from .text_arrays import ALPHANUMERIC, LOWER, SpanHasher, word_bounds

# Terms that name groups of people; terms of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "young", "old"),
)

SAMPLE_ROWS = 8_000
REJECT_FROM = 0.3


STEM_BYTES = (5, 6, 7)
LEVELS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """What a document's words add to its score.

    `stems` are sorted hashes of whole words and of word beginnings. Row i of `weights`
    is what stem i adds with its first, second and third occurrence in a document.
    """

    stems: np.ndarray
    weights: np.ndarray
    intercept: float


def _stems(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and of its beginnings of `STEM_BYTES`.

    With `wanted`, a table by a hash's upper 16 bits, only those it marks.
    """
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    hasher = SpanHasher(LOWER[data])
    found = []
    for size in (None, *STEM_BYTES):
        if size:
            longer = ends - starts > size
            texts, starts, ends = texts[longer], starts[longer], ends[longer]
        stems = hasher.spans(starts, starts + size if size else ends)
        kept = wanted[stems >> np.uint64(48)] if wanted is not None else slice(None)
        found.append((texts[kept], stems[kept]))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _counted(texts: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, stem) in order of text, with the number of occurrences."""
    order = np.lexsort((stems, texts))
    texts, stems = texts[order], stems[order]
    new = np.ones(len(texts), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (stems[1:] != stems[:-1])
    first = np.flatnonzero(new)
    return texts[first], stems[first], np.diff(np.append(first, len(texts)))


def _stem_lists():
    def lists(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        texts, stems, counts = _counted(*_stems(data, offsets))
        bounds = np.searchsorted(texts, np.arange(len(offsets)))
        return [list_column(stems.view(np.int64), bounds), list_column(np.minimum(counts, LEVELS).astype(np.int8), bounds)]

    return lists


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most about `rows` labelled documents, chosen by a hash of their id.

    The bound keeps the fit on one machine; it doesn't change with the size of the corpus.
    Rows without a label, and ids labelled both ways, are left out.
    """
    usable = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    )
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def swaps_of(term: str, groups=IDENTITY_TERMS) -> list[tuple[str, str]]:
    """The term with each term that can stand in its place."""
    return [(term, other) for group in groups if term in group for other in group if other != term]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    least_documents: int = 5,
    sparsity: float = 5e-4,
    swap_penalty: float = 1.0,
    steps: int = 150,
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of labelled documents.

    `labels` has doc_id and toxic (0 or 1). With no labelled row of either class the model
    knows no words and gives every text the share of toxic rows (a half if there are none).
    """
    sample = written(labelled_sample(documents, labels, sample_rows), "labelled_sample")
    terms = "|".join(t for group in IDENTITY_TERMS for t in group)
    mentions = (
        sample.select(F.explode(F.split("text", r"(?<=[.!?])\s+|\n")).alias("sentence"))
        .where(F.col("sentence").rlike(rf"(?i)\b({terms})\b"))
        .select(F.explode(F.expr(rf"array_distinct(regexp_extract_all(lower(sentence), '\\b({terms})\\b', 1))")).alias("term"))
        .groupBy("term")
        .count()
    )
    numbered = sample.withColumn("row", F.monotonically_increasing_id())
    lists = written(add_text_columns(numbered, _stem_lists, "stems array<bigint>, counts array<tinyint>", ["row", "toxic"]), "stems")
    rows = lists.select("row", "toxic").toPandas().sort_values("row")
    target = rows["toxic"].to_numpy(dtype=float)
    if len(target) == 0 or target.min() == target.max():
        share = min(max(float(target.mean()) if len(target) else 0.5, 1e-3), 1 - 1e-3)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((0, LEVELS)), float(np.log(share / (1 - share))))
    found = lists.select("row", "toxic", F.explode(F.arrays_zip("stems", "counts")).alias("f"))
    found = found.select("row", "toxic", F.col("f.stems").alias("stem"), F.col("f.counts").alias("count"))
    entries = found.join(_telling(found, float(target.mean()), least_documents), "stem").select("row", "stem", "count").toPandas()
    vocabulary, column = np.unique(entries["stem"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    doc, counts = np.searchsorted(rows["row"], entries["row"]), entries["count"].to_numpy()
    reached = [np.flatnonzero(counts > level) for level in range(LEVELS)]
    doc, column = np.concatenate([doc[r] for r in reached]), np.concatenate([column[r] * LEVELS + i for i, r in enumerate(reached)])
    swaps = _swap_columns(vocabulary, {r["term"]: r["count"] / len(target) for r in mentions.collect()}, swap_penalty)
    weights, intercept = _fit(doc, column, target, len(vocabulary) * LEVELS, swaps, sparsity, steps)
    weights = weights.reshape(-1, LEVELS)
    used = weights.any(axis=1)
    return ToxicityModel(vocabulary[used], weights[used], intercept)


def _telling(found: DataFrame, share: float, least_documents: int) -> DataFrame:
    """Stems in enough documents whose toxic share is over three standard errors from the usual one."""
    totals = found.groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    excess = F.col("toxic") - share * F.col("n")
    return totals.where((F.col("n") >= least_documents) & (excess * excess > 9 * share * (1 - share) * F.col("n"))).select("stem")


def term_stems(term: str) -> np.ndarray:
    """The hashes of a term and of its beginnings, as the classifier sees them."""
    data = np.frombuffer(term.encode(), dtype=np.uint8)
    return _stems(data, np.array([0, len(data)]))[1]


def _swap_columns(vocabulary: np.ndarray, mentions: dict[str, float], penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each swap changes: its number, a column and a sign per changed weight; and the strength of each swap.

    A swap changes the weights of the whole word and of its beginnings, for each occurrence.
    Texts that name a group once, twice or more often are swaps of their own.
    """
    numbers, columns, signs, strength = [], [], [], []
    for term, share in sorted(mentions.items()):
        for _, other in swaps_of(term):
            for times in range(1, LEVELS + 1):
                for word, sign in ((term, 1.0), (other, -1.0)):
                    known = np.flatnonzero(np.isin(vocabulary, term_stems(word)))
                    reached = np.add.outer(known * LEVELS, np.arange(times)).ravel()
                    numbers += [len(strength)] * len(reached)
                    columns += reached.tolist()
                    signs += [sign] * len(reached)
                strength.append(penalty * share)
    return np.array(numbers, dtype=np.int64), np.array(columns, dtype=np.int64), np.array(signs), np.array(strength)


def _fit(doc, column, target, n_words, swaps, sparsity, steps) -> tuple[np.ndarray, float]:
    """Accelerated proximal gradient: log loss, squared score changes under swaps, absolute weights."""
    swap, changed, sign, strength = swaps
    rows = len(target)
    lengths = np.bincount(doc, minlength=rows)
    step = 4.0 / (1.0 + np.percentile(lengths, 99) + 8 * strength.sum())
    weights = ahead = np.zeros(n_words + 1)  # the last one is the intercept
    momentum = 1.0

    def loss_and_slope(w):
        score = np.bincount(doc, weights=w[column], minlength=rows) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
        error = (chance - target) / rows
        slope = np.append(np.bincount(column, weights=error[doc], minlength=n_words), error.sum())
        change = np.bincount(swap, weights=sign * w[changed], minlength=len(strength))
        slope[:-1] += np.bincount(changed, weights=2 * sign * (strength * change)[swap], minlength=n_words)
        loss = np.logaddexp(0, score).mean() - (target * score).mean() + (strength * change**2).sum()
        return loss, slope

    for _ in range(steps):
        loss, slope = loss_and_slope(ahead)
        while True:
            moved = ahead - step * slope
            moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * sparsity, 0)
            gap = moved - ahead
            if loss_and_slope(moved)[0] <= loss + slope @ gap + gap @ gap / (2 * step) + 1e-12:
                break
            step /= 2
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
        step *= 1.1
    return weights[:-1], float(weights[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str], reject_from: float = REJECT_FROM) -> DataFrame:
    """`keep` columns of every document with `score` (0 to 1) and `predicted` (1 if rejected).

    A null or empty text scores as one without any known word. The model is a few hundred
    weights, whatever the corpus.
    """

    def scorer():
        wanted = np.zeros(1 << 16, dtype=bool)
        wanted[model.stems >> np.uint64(48)] = True

        def scores(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            total = np.full(len(offsets) - 1, model.intercept)
            if len(model.stems) and len(data):
                texts, stems = _stems(data, offsets, wanted)
                at = np.minimum(np.searchsorted(model.stems, stems), len(model.stems) - 1)
                known = model.stems[at] == stems
                texts, at, counts = _counted(texts[known], at[known])
                gains = np.cumsum(model.weights, axis=1)[at, np.minimum(counts, LEVELS) - 1]
                total += np.bincount(texts, weights=gains, minlength=len(total))
            chance = 1 / (1 + np.exp(-np.clip(total, -40, 40)))
            return [pa.array(chance), pa.array((chance >= reject_from).astype(np.int32))]

        return scores

    return add_text_columns(documents, scorer, "score double, predicted int", keep)
