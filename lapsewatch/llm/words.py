"""Vectorised words of Arrow text columns: one 64-bit hash per word, no Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS = np.ones(1, np.uint64)


def byte_classes(separators: bytes) -> np.ndarray:
    """Table of 256 bytes: A-Z become lower case, ``separators`` become 0, and NUL a byte that no text has."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


SPACED = byte_classes(b" \t\n\x0b\x0c\r")
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * len(_POWERS)), _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: first row, bytes, and text bounds in them.

    A null text has no bytes. A text longer than ``chunk_bytes`` is a run of its own.
    """
    wide = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(wide.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(wide):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, first word of each text (and the end), and each word's first byte."""
    low = table[data]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = low != 0
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[1:-1][heads]
    tails = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[tails] = inside[1:-1][tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), start
    sizes = end - start + 1
    hashes = np.empty(len(start), np.uint64)
    # Letters take eight bytes each here, so a long text is hashed some words at a time.
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(low), CHUNK_BYTES)), len(start)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = low[start[a]:end[b - 1] + 1]
        letters = part[part != 0].astype(np.uint64) + np.uint64(7)
        own = sizes[a:b]
        first = np.cumsum(own) - own
        letters *= _powers(int(own.max()))[np.arange(len(letters)) - np.repeat(first, own)]
        hashes[a:b] = mix(np.add.reduceat(letters, first) + own.astype(np.uint64))
    return hashes, np.searchsorted(start, bounds), start


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words, by the position of the first."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + n] * np.uint64(2 * k + 3))
    return out
