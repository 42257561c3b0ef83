"""Vectorised word hashing: whole columns of text become arrays of 64-bit word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions work on UTF-8 bytes, so no text is ever split into Python
strings, and they keep memory to a small multiple of the text given to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer single text is taken alone.
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) * 2 + 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) whose texts together stay within `limit` bytes where possible."""
    sizes = np.diff(_buffers(texts)[1])
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, end
        start = end


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row boundaries; null rows are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of some texts: byte ranges in `raw`, `first[i]:first[i + 1]` for text i.

    `rows` has the byte range of each text.
    """

    def __init__(self, texts: pa.Array, fold: bool = False) -> None:
        """`fold` lower-cases A to Z before hashing."""
        raw, rows = _buffers(texts)
        self.rows = rows
        self.raw = _FOLD[raw] if fold else raw
        # a blank after every text keeps the words of neighbouring texts apart
        inside = np.zeros(len(raw) + 1, np.int8)
        inside[:-1] = ~_SPACE[raw]
        starts = inside[:-1].astype(bool)
        starts[1:] &= inside[:-2] == 0
        cuts = rows[1:-1][rows[1:-1] < len(raw)]
        starts[cuts] = inside[cuts] == 1
        self.start = np.flatnonzero(starts)
        ends = inside[:-1].astype(bool) & (inside[1:] == 0)
        last = cuts[cuts > 0] - 1
        ends[last] = inside[last] == 1
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, rows)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return span_hashes(self.raw, self.start, self.end)

    def inside(self, size: int) -> np.ndarray:
        """For each run of `size` words, whether it lies within one text."""
        fits = np.ones(max(0, len(self.start) - size + 1), bool)
        for back in range(1, size):
            edge = self.first[1:-1] - back
            fits[edge[(edge >= 0) & (edge < len(fits))]] = False
        return fits


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte range of `raw`; no range may be empty."""
    if not len(start):
        return np.empty(0, np.uint64)
    length = end - start
    total = np.zeros(len(length), np.uint64)
    longest = int(length.max())
    place = _powers(_BASE, longest)
    alive = np.arange(len(length))
    for i in range(min(longest, 48)):
        total[alive] += _BYTE_CODES[raw[start[alive] + i]] * place[i]
        alive = alive[length[alive] > i + 1]
    for i in alive:  # the few very long ones
        total[i] = (_BYTE_CODES[raw[start[i]:end[i]]] * place[:length[i]]).sum(dtype=np.uint64)
    return mix(total + length.astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive words; window i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)
