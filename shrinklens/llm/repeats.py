"""Remove long strings that occur more than once, by sorting suffixes column by column.

Every window of `length` bytes has an anchor: the short string in it with the smallest
hash. Equal windows have equal anchors at the same place, so windows are dealt to tasks by
their anchor, and only anchors that occur more than once are looked at. Neighbouring
windows with one anchor make a segment of text.

The segments of an anchor are a small collection of documents, aligned at the anchor. Their
suffixes are sorted by inserting one symbol per segment each round, from the last column
to the first: a round's symbols, in the order of the suffixes behind them, are a column of
the collection's Burrows-Wheeler transform, and sorting them stably gives the next order.
The common prefixes of neighbours are updated along with it. Because equal windows start in
the same column, suffixes of different columns never have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .batches import written
from .text_arrays import SpanHasher, text_pieces

LENGTH = 200
ANCHOR = 48
_PLACE_BITS = 24
# Segments of an anchor that occurs more often are dealt out by window, as no task can hold them.
CROWD = 200_000
# Segments that a task compares at a time, if an anchor has no more.
GROUPS_BYTES = 16 << 20


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, the anchor's place and hash."""
    size = len(data) - anchor + 1
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none
    hashes = SpanHasher(data).every(anchor)
    width = length - anchor + 1
    first, count, place = [none], [none], [none]
    step = (1 << _PLACE_BITS) - width  # longer texts are looked at in overlapping parts
    for begin in range(0, size - width + 1, step):
        part = hashes[begin : begin + step + width - 1]
        ranked = (part >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(part), dtype=np.uint64)
        least = begin + (_sliding_minimum(ranked, width) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = begin + np.arange(len(least))
        row = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[row + 1]
        starts, least = starts[inside], least[inside]
        new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1))) if len(starts) else none
        first.append(starts[new])
        count.append(np.diff(np.append(new, len(starts))))
        place.append(least[new])
    first, count, place = np.concatenate(first), np.concatenate(count), np.concatenate(place)
    return first, count, place, hashes[place].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def repeated_windows(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray, place: np.ndarray, group: np.ndarray, copies: np.ndarray, length: int = LENGTH
) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start in `text`) of each window that occurs more than once within its group.

    Segments are spans of `text` whose anchors are at `place`; each stands for `copies`
    equal ones. All groups are sorted together, as their numbers come before any symbol.
    """
    order = np.argsort(group, kind="stable")
    # shared[i]: common prefix of suffix i with the one before it; -1 between groups
    shared = np.where(np.append(True, group[order][1:] != group[order][:-1]), -1, 0)
    found = []
    for column in range(int((ends - place).max()) - 1, -int((place - starts).max()) - 1, -1):
        at = place[order] + column
        present = (at >= starts[order]) & (at < ends[order])
        symbols = np.where(present, text[np.clip(at, 0, len(text) - 1)].astype(np.int16) + 1, 0)
        # Groups stay together: their edges cut the order into runs that are sorted apart.
        run = np.cumsum(shared < 0)
        moved = np.lexsort((symbols, run))
        symbols, run = symbols[moved], run[moved]
        same = np.append(False, (symbols[1:] == symbols[:-1]) & (run[1:] == run[:-1]))
        edge = np.append(True, run[1:] != run[:-1])
        # Behind an equal symbol, what is common is the least on the way from one suffix to the next.
        later = np.flatnonzero(same)
        common = np.where(edge, -1, 0)
        if len(later):
            bounds = np.column_stack([moved[later - 1] + 1, moved[later] + 1]).ravel()
            least = np.minimum.reduceat(np.append(shared, 0), bounds)[::2]
            common[later] = np.where(symbols[later] > 0, least + 1, 0)
        order, shared = order[moved], common
        long = shared >= length
        alike = long | np.append(long[1:], False) | ((copies[order] > 1) & (symbols > 0) & (place[order] + column + length <= ends[order]))
        if alike.any():
            found.append((order[alike], place[order[alike]] + column))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_pieces(batch, "text"):
            anchor, n = np.unique(anchors(data, offsets)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n)], ["anchor", "n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each text (content, size) without their bytes."""
    for batch in batches:
        content, size = batch.column("content").to_numpy(), batch.column("size").to_numpy()
        for row, _, data, offsets in text_pieces(batch, "text"):
            first, count, place, anchor = anchors(data, offsets)
            if not len(first):
                continue
            of = np.searchsorted(offsets, first, side="right") - 1
            digest = SpanHasher(data).spans(first, first + count + LENGTH - 1).view(np.int64)
            columns = [content[row + of], size[row + of], anchor, digest, (first - offsets[of]).astype(np.int32), count.astype(np.int32), (place - first).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["content", "size", "anchor", "digest", "start", "windows", "place"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut segments out of the texts.

    They are dealt out by their anchor; those of a crowded one, window by window, by a hash
    of the window.
    """
    names = ["deal", "anchor", "digest", "copies", "skipped", "place", "segment"]
    for batch in batches:
        for row in range(batch.num_rows):
            text = np.frombuffer((batch.column("text")[row].as_py() or "").encode(), np.uint8)
            runs = batch.column("runs").slice(row, 1).flatten()
            field = {f.name: runs.field(f.name).to_numpy(zero_copy_only=False) for f in runs.type}
            crowded = field["crowded"].astype(bool)
            # how many pieces a segment is cut into, which piece each is, and how many windows it has
            pieces = np.where(crowded, field["windows"], 1)
            of = np.repeat(np.arange(len(pieces)), pieces)
            skipped = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = field["start"][of].astype(np.int64) + skipped
            ends = starts + np.where(crowded, 1, field["windows"])[of] + LENGTH - 1
            deal = np.where(crowded[of], SpanHasher(text).spans(starts, ends).view(np.int64), field["anchor"][of])
            parts = [text[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [deal, field["anchor"][of], field["digest"][of], field["copies"][of], skipped.astype(np.int32), field["place"][of] - skipped.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.array(parts, pa.binary())], names)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows of segments that come sorted by `deal`, some groups at a time."""
    held: list[pa.RecordBatch] = []

    def found() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        column = {name: rows[name].to_numpy() for name in ("deal", "anchor", "digest", "copies", "skipped", "place")}
        parts = rows["segment"].to_pylist()
        text = np.frombuffer(b"".join(parts), np.uint8)
        ends = np.cumsum([len(p) for p in parts])
        starts = np.append(0, ends[:-1])
        segment, at = repeated_windows(text, starts, ends, starts + column["place"], column["deal"], column["copies"])
        order = np.argsort(at)
        segment, at = segment[order], at[order] - starts[segment[order]]
        new = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (at[1:] > at[:-1] + 1))[: len(at)])
        last = np.append(new[1:], len(at))[: len(new)] - 1
        skipped = column["skipped"][segment[new]]
        columns = [column["anchor"][segment[new]], column["digest"][segment[new]], at[new] + skipped, at[last] + LENGTH + skipped]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32))], ["anchor", "digest", "first", "stop"])

    size = 0
    for batch in batches:
        if size > GROUPS_BYTES and held[-1].column("deal")[-1].as_py() != batch.column("deal")[0].as_py():
            yield found()
            size = 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield found()


def find_repeats(texts: DataFrame) -> DataFrame:
    """The `spans` (first, stop) of repeated bytes in each distinct text that has any.

    `texts` has doc_id, text, and content and size, which tell texts apart. Equal texts have
    equal spans, so they share a row here.
    """
    key = ["content", "size"]
    counts = texts.select("text").mapInArrow(_anchor_counts, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    # An anchor that occurs once can't be in equal windows.
    shared = counts.where("n > 1").select("anchor", (F.col("n") > CROWD).alias("crowded"))
    runs = texts.select("text", *key).mapInArrow(
        _runs, "content bigint, size int, anchor bigint, digest bigint, start int, windows int, place int"
    )
    runs = written(runs.join(shared, "anchor"), "shared_segments")
    distinct = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*key, "start", "windows", "place", "crowded")).alias("one")
    )
    holders = texts.groupBy(*key).agg(F.min("doc_id").alias("holder"))
    wanted = (
        distinct.select("anchor", "digest", "copies", "one.*")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("anchor", "digest", "copies", "start", "windows", "place", "crowded")).alias("runs"))
        .join(holders, key)
    )
    segments = (
        texts.join(wanted, key)
        .where(F.col("doc_id").eqNullSafe(F.col("holder")))
        .select("text", "runs")
        .mapInArrow(_segments, "deal bigint, anchor bigint, digest bigint, copies bigint, skipped int, place int, segment binary")
    )
    compared = segments.repartition("deal").sortWithinPartitions("deal").mapInArrow(_compare, "anchor bigint, digest bigint, first int, stop int")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop"))
    return runs.join(compared, ["anchor", "digest"]).groupBy(*key).agg(F.collect_set(span).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, merged, parts, at = text.as_py().encode(), [], [], 0
            for first, stop in sorted((s["first"], s["stop"]) for s in spans.as_py() or ()):
                if merged and first <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                else:
                    merged.append({"first": first, "stop": stop})
            for span in merged:
                parts.append(data[at : span["first"]])
                at = span["stop"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(merged)
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())])))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "removed"])


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every document's doc_id, the bytes `kept` (binary) and the maximal runs `removed` (first, stop).

    Removed is each byte covered by a string of `LENGTH` bytes that also starts anywhere
    else, in this document or another; nothing is kept of a document that occurs twice, if
    it is that long. A null text is empty, and shorter texts stay whole. Rows that repeat an
    id are documents of their own. Bytes may be cut within a character.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    texts = texts.withColumns({"content": F.xxhash64("text"), "size": F.octet_length("text")})
    spans = find_repeats(texts)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(spans, ["content", "size"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_cut, f"doc_id {id_type}, kept binary, removed array<struct<first:int,stop:int>>")
    )
