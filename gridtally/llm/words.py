"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in slices of a bounded number of
bytes (a longer text is a slice of its own), without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_random = np.random.default_rng(20240611)
_BYTE = _random.integers(0, 2 ** 64, 256, dtype=np.uint64)
_BYTE_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer of multiply and shift steps)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + texts - 1`` of a batch."""

    first: int
    texts: int
    data: np.ndarray        # bytes of the slice
    start: np.ndarray       # of each word, in data
    end: np.ndarray
    hash: np.ndarray        # 64 bits per word, from its bytes alone
    bounds: np.ndarray      # words of text i: bounds[i] to bounds[i + 1]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words within one text, and where they start."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for i in range(length):
            total = total * _STEP + self.hash[i:i + n]
        text = np.repeat(np.arange(self.texts), np.diff(self.bounds))
        inside = np.flatnonzero(text[:n] == text[length - 1:])
        return mix(total[inside]), inside


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Split a batch's texts into words; nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield _split(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, lower)
        first = last


def _split(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool) -> Words:
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BYTE_IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    # A word also ends where its text does.
    edges = offsets[(offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    start = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    cuts = edges[edges > 0] - 1
    ends[cuts] = inside[1:-1][cuts]
    end = np.flatnonzero(ends) + 1
    if len(start):
        length = end - start
        at = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        spelled = _BYTE[data[inside[1:-1]]] * powers(int(length.max()))[at]
        hashed = mix(np.add.reduceat(spelled, np.cumsum(length) - length))
    else:
        hashed = np.empty(0, np.uint64)
    return Words(first, len(offsets) - 1, data, start, end, hashed, np.searchsorted(start, offsets))
