"""Vectorised hashing of words and word windows over Arrow string columns.

A word is a maximal run of bytes other than space and the controls 9 to 13.  Hashes are
64-bit polynomials over a mixed byte table, the same on every machine and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASES = (_BASE, pow(_BASE, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), _BASES[inverse], np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * powers(n, inverse=True))


class Words(NamedTuple):
    """The words of some texts: their hashes, byte ranges and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def whole(self, size: int) -> np.ndarray:
        """For each run of ``size`` words, whether it lies within one text."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return text[size - 1 :] == text[: max(0, len(text) - size + 1)]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a missing text is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]).astype(np.int64)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` folds the letters A to Z."""
    data, bounds = buffers(texts)
    inner = ~SPACES[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inner[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inner & edge[:-1])
    edge[1:-1] = ~inner[1:]
    edge[bounds] = True
    ends = np.flatnonzero(inner & edge[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER if lower else BYTES)[data] * powers(len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data) + 1, inverse=True)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or a single longer row."""
    for batch in batches:
        _, bounds = buffers(batch.column(column))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
