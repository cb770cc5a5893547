"""Numpy views of Arrow text columns and hashing of all words in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once: temporary arrays take some 60 times as much memory.
WINDOW_BYTES = 1_000_000

# Multiplier of the rolling word hash; odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

LETTER, UPPER, DIGIT, SPACE, SYMBOL, STOP = 1, 2, 4, 8, 16, 32


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, dtype=np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[ord("a"):ord("z") + 1] = LETTER
    kinds[ord("A"):ord("Z") + 1] = LETTER | UPPER
    kinds[[ord(c) for c in ".,;:'?()-"]] = STOP  # marks of ordinary prose
    kinds[128:] = LETTER  # bytes of characters outside ASCII
    return kinds


KINDS = _byte_kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each row's offsets in them; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if column.offset:
        column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def windows(data: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a byte array into ranges of about ``size`` bytes that end after white space.

    A word longer than a whole range is cut.
    """
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        if end < len(data):
            spaces = np.flatnonzero(KINDS[data[start:end]] == SPACE)
            end = start + int(spaces[-1]) + 1 if len(spaces) else end
        yield start, end
        start = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, start: int,
                end: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every word (letters and digits, case of A-Z ignored) in a range."""
    part = data[start:end]
    inside = (KINDS[part] & (LETTER | DIGIT)) > 0
    edge = np.empty(len(part), dtype=bool)
    edge[:1] = True
    edge[1:] = inside[1:] != inside[:-1]
    rows = bounds[(bounds >= start) & (bounds < end)] - start
    edge[rows] = True
    cuts = np.flatnonzero(edge)
    first = cuts[inside[cuts]]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    last = np.append(cuts, len(part))[np.searchsorted(cuts, first, side="right")]
    powers = np.full(len(part), BASE, dtype=np.uint64)
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(part) + 1, dtype=np.uint64)
    np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    back = np.full(len(part), INVERSE, dtype=np.uint64)
    np.cumprod(back, out=back)
    hashes = (sums[last] - sums[first]) * back[first]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return np.searchsorted(bounds, first + start, side="right") - 1, hashes


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order, by sorting."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]
