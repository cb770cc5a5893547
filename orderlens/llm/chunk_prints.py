"""Fingerprints of whole texts from chunks that the text itself delimits.

A rolling hash of the last eight bytes marks the ends of chunks, so an edit
changes the chunks around it and leaves the others alone.  A fingerprint
names the level of its chunk ends and holds a short signature of every chunk,
for this level and for the next, which has about half as many chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.arrays import WINDOW_BYTES
from orderlens.llm.token_counts import BATCH_CHARS, grouped

ROLLING_BYTES = 8
USUAL_CHUNKS = 64
MOST_CHUNKS = 256
LEAST_LEVEL = 2
LEVELS = 34  # a 32-bit hash ends in at most 32 zero bits; the last level marks the end of a text

# A signature has 12 bits, written as two of these characters.
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each byte and the seven before it."""
    total = data.astype(np.uint32)
    factor = 0x01000193
    for width in (1, 2, 4):
        total[width:] += total[:-width] * np.uint32(pow(factor, width, 2**32))
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total ^ (total >> np.uint32(12))


def chunk_ends(data: np.ndarray, text_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Possible ends of chunks: place, level, and sum of all rolling hashes up to there.

    A level is the number of zero bits that the hash ends in.  Each text is
    followed by ``ROLLING_BYTES`` zeros, the last of which ends its last chunk.
    """
    carried = np.uint64(0)
    for start in range(0, len(data), WINDOW_BYTES):
        before = min(start, ROLLING_BYTES - 1)
        hashes = rolling_hashes(data[start - before:start + WINDOW_BYTES])[before:]
        sums = np.cumsum(hashes, dtype=np.uint64) + carried
        carried = sums[-1]
        marked = (hashes & np.uint32((1 << LEAST_LEVEL) - 1)) == 0
        for back in range(ROLLING_BYTES - 1, -1, -1):
            padding = text_ends - back - start
            marked[padding[(padding >= 0) & (padding < len(marked))]] = back == 0
        places = np.flatnonzero(marked)
        found = hashes[places]
        levels = np.bitwise_count((found & (~found + np.uint32(1))) - np.uint32(1))
        levels[np.isin(places + start, text_ends, assume_unique=True)] = LEVELS - 1
        yield places + start, levels, sums[places]


def text_prints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: ``level:signatures:signatures of the next level``.

    The level follows from a text's size, so that about ``USUAL_CHUNKS`` chunks
    or fewer are expected.  A text that repeats itself can have far more; then
    the lowest level with at most ``MOST_CHUNKS`` is taken.
    """
    padding = b"\0" * ROLLING_BYTES
    encoded = [text.encode() for text in texts]
    text_ends = np.cumsum([len(text) + ROLLING_BYTES for text in encoded]) - 1
    data = np.frombuffer(padding.join([*encoded, b""]), dtype=np.uint8)
    places, levels, sums = (np.concatenate(part) for part in zip(*chunk_ends(data, text_ends)))
    rows = np.searchsorted(text_ends, places)
    counts = np.bincount(rows * LEVELS + levels, minlength=len(texts) * LEVELS).reshape(-1, LEVELS)
    chunks = counts[:, ::-1].cumsum(axis=1)[:, ::-1]  # with at least each level
    expected = np.ceil(np.log2(np.diff(text_ends, prepend=-1) / USUAL_CHUNKS)).astype(np.int64)
    level = np.maximum(np.maximum((chunks > MOST_CHUNKS).sum(axis=1), expected), LEAST_LEVEL)
    written = []
    for more in (0, 1):
        kept = levels >= np.minimum(level + more, LEVELS - 1)[rows]
        marks = (np.diff(sums[kept], prepend=np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        written.append((np.stack([DIGITS[marks >> np.uint64(6)], DIGITS[marks & np.uint64(63)]], axis=1).tobytes().decode(),
                        [0, *(2 * np.cumsum(np.bincount(rows[kept], minlength=len(texts)))).tolist()]))
    (fine, fine_cuts), (coarse, coarse_cuts) = written
    return [f"{level}:{fine[fine_cuts[n]:fine_cuts[n + 1]]}:{coarse[coarse_cuts[n]:coarse_cuts[n + 1]]}"
            for n, level in enumerate(level.tolist())]


def print_likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Signatures of one level are compared by edit distance: the fewest chunks to
    delete and insert, as a share of all chunks.  Fingerprints whose levels lie
    further apart than one have no level in common and are unlike.
    """
    if one == other:
        return 1.0
    (level, *own), (other_level, *others) = one.split(":"), other.split(":")
    apart = int(level) - int(other_level)
    if abs(apart) > 1:
        return 0.0
    a, b = own[max(-apart, 0)], others[max(apart, 0)]
    # Longest common subsequence with one bit for each chunk of `a`.
    where: dict[str, int] = {}
    for n in range(0, len(a), 2):
        where[a[n:n + 2]] = where.get(a[n:n + 2], 0) | 1 << n // 2
    every = (1 << len(a) // 2) - 1
    free = every
    for n in range(0, len(b), 2):
        hit = free & where.get(b[n:n + 2], 0)
        free = (free + hit | free - hit) & every
    return 4 * (len(a) // 2 - free.bit_count()) / (len(a) + len(b))


def text_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty, and equal texts have equal ones.

    Whole texts count, however long: a text needs a few times its own size in memory.
    """
    @F.arrow_udf("string")
    def compute(column: pa.Array) -> pa.Array:
        texts = column.fill_null("").to_pylist()
        return pa.array([found for group in grouped(texts, BATCH_CHARS) for found in text_prints(group)], pa.string())

    return compute(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; null where either is null."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else print_likeness(x, y)
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compare(one, other)
