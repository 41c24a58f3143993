"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a longest run of characters other than space and ``\\t \\n \\v \\f \\r``.  Those
six are single bytes in UTF-8 that occur in no other character, so words can be found
and hashed without decoding a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Byte values with A-Z lower-cased, all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Texts are worked on in blocks of about this many bytes, which keeps the arrays in cache.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[SPACE] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """The words of some texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray  # of each text's bytes in data, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of each text's words, and the number of all words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        lo = self.start[0]
        place = np.arange(lo, len(self.data)) - np.repeat(self.start, np.diff(self.start, append=len(self.data)))
        # Space bytes count zero, so those behind a word leave its sum as it is.
        value = _BYTE[self.data[lo:]] * powers(_BASE, int(place.max()) + 1)[place]
        return mixed(np.add.reduceat(value, self.start - lo) + (self.end - self.start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts whose bytes lie in ``data`` at ``offsets``."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Ranges of rows of about ``size`` bytes, each with its words; one long text is one block."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        part = data[offsets[at] : offsets[to]]
        yield at, to, find_words(LOWER[part] if lower else part, offsets[at : to + 1] - offsets[at])
        at = to


def window_hashes(words: np.ndarray, first: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` words in a row, and which of them lie within one text.

    ``words`` are word hashes; the result has a value for each word as a window's first.
    """
    n = len(words)
    total = np.zeros(n, dtype=np.uint64)
    base = np.uint64(base)
    for k in range(size):
        total *= base
        if k < n:
            total[: n - k] += words[k:]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return mixed(total), left >= size


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each value and the ``size - 1`` after it."""
    out, span = values.copy(), 1
    while span < size:
        step = min(span, size - span)
        if step < len(out):
            out[:-step] = pick(out[:-step], out[step:])
        span += step
    return out


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edge = np.zeros(n + size + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge)[:n] > 0
