"""Numpy views of text columns: whole batches of documents as one byte array.

Tasks that have to look at every byte of every text do it on the UTF-8 bytes of many
documents at once. `text_pieces` bounds how many bytes are in memory, and the word
functions find and hash all words of a piece without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

# Every byte but tab, line feed, vertical tab, form feed, carriage return and space.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes together.

    Yields the first row, the row after the last, the bytes and the offsets of the texts
    in them (one more than rows). A null text is empty. A longer text is a piece alone.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(byte_buffer, dtype=np.uint8) if byte_buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of `word_bytes`, and each text's first word (one more than texts).

    A word never crosses from one text into the next.
    """
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    inner = offsets[1:-1]
    starts_here = inside & ~before[:-1]
    first_bytes = inner[inner < len(data)]
    starts_here[first_bytes] = inside[first_bytes]
    starts = np.flatnonzero(starts_here)
    ends_here = before[1:].copy()
    ends_here[:-1] &= ~inside[1:]
    last_bytes = inner[inner > 0] - 1
    ends_here[last_bytes] = inside[last_bytes]
    ends = np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _mixing_table(seed: int) -> np.ndarray:
    """A fixed random 64-bit value for each byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = _mixing_table(7)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0 up to base**size, modulo 2**64."""
    powers = np.full(size + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


class SpanHasher:
    """64-bit hashes of any spans of a byte array, each from two prefix sums.

    A span's hash depends on its bytes alone, so equal spans of different arrays agree.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, len(data).bit_length())
        self._inverse = _powers(_ODD_INVERSE, size)
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_ODD, size)[: len(data)], out=self._prefix[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts])

    def every(self, width: int) -> np.ndarray:
        """The hashes of all spans of one width, by start."""
        count = len(self._prefix) - width
        return mixed((self._prefix[width:] - self._prefix[:count]) * self._inverse[:count])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
