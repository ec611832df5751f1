"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  Two different words
share a hash with a chance of about 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 1 << 22  # bytes hashed at once; bounds the temporary arrays

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)  # byte + 1, so that a zero byte counts
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind, count=len(column) + 1, offset=column.offset * kind().itemsize)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets.astype(np.int64) - int(offsets[0]), data[int(offsets[0]) : int(offsets[-1])]


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows with up to ``size`` bytes of text together, or a single longer one."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def _next_break(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """First position from ``at`` on where no word can span."""
    row_end = int(offsets[np.searchsorted(offsets, at)])
    while at < row_end:
        spaces = np.flatnonzero(_SPACE[data[at : min(at + 4096, row_end)]])
        if len(spaces):
            return at + int(spaces[0])
        at = min(at + 4096, row_end)
    return row_end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's position in them (n + 1 offsets)."""
    offsets, data = text_buffers(column)
    hashes, positions, low = [], [], 0
    while low < len(data):
        high = len(data) if low + _STEP >= len(data) else _next_break(data, offsets, low + _STEP)
        part = data[low:high]
        inside = ~_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins[inside])
        if len(starts):
            size = int(np.count_nonzero(inside))
            lengths = np.diff(np.append(starts, size))
            factors = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
            place = np.arange(size) - np.repeat(starts, lengths)
            hashes.append(mix(np.add.reduceat(_LOWER[part[inside]] * factors[place], starts)))
            positions.append(np.flatnonzero(begins) + low)
        low = high
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(column) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)


def ngram_hashes(words: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` words that start at each position (shorter by order - 1)."""
    n = max(0, len(words) - order + 1)
    total = np.full(n, order, dtype=np.uint64) * GOLDEN
    for i in range(order):
        total = mix(total + words[i : i + n])
    return total
