"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components, deal_into_blocks
from orderlens.session import shared_root

SEED = 42
SHINGLES_AT_ONCE = 65_536
BLOCK_ROWS = 2_048
PLANES_BETWEEN_CHECKS = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """64 majority bits over the hashes of all word shingles, repeats included.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        if count > 1:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(part)]
        digests = b"".join([xxh64_digest(shingle, SEED) for shingle in shingles])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """The signed 64-bit fingerprint of every row's text; null counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or "", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=[id_col, "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"`{id_col}` {kind}, print long")


def band_masks(max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of up to ``max_bits`` bits.

    The 64 bits are cut into ``max_bits`` + 2 bands.  The differing bits touch
    at most ``max_bits`` of them, so two bands at least are equal.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    bands = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(bands, 2)]


def _ahead(planes: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """For each of the given words, the lanes that lie ``by`` places further on.

    The last word of the planes must be padding.
    """
    skip, bits = divmod(by, 64)
    last = planes.shape[1] - 1
    lanes = planes[:, np.minimum(words + skip, last)] >> np.uint64(bits)
    if bits:
        lanes |= planes[:, np.minimum(words + skip + 1, last)] << np.uint64(64 - bits)
    return lanes


def _lanes(flags: np.ndarray, words: int) -> np.ndarray:
    """Pack flags into 64 lanes a word."""
    padded = np.zeros((*flags.shape[:-1], words * 64), dtype=np.uint8)
    padded[..., :flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def close_pairs(prints: np.ndarray, groups: np.ndarray,
                max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of prints of one group that differ in at most ``max_bits`` bits.

    Rows of a group are neighbours.  Bit k of all prints is stored as one
    plane of 64 lanes a word.  For each shift s, all rows i are compared with
    i + s at once: the differing bits of a plane are added to per-lane counters
    by carry-save steps, and words whose lanes all exceed the limit are dropped.
    """
    count = len(prints)
    words = -(-count // 64) + 1
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = _lanes(bits.T, words)
    width = max(max_bits.bit_length(), 1)
    for shift in range(1, count):
        same = groups[shift:] == groups[:-shift]
        if not same.any():
            return
        alive = _lanes(same, words)
        live = np.flatnonzero(alive)
        alive = alive[live]
        differing = planes[:, live] ^ _ahead(planes, live, shift)
        counters = np.zeros((width, len(live)), dtype=np.uint64)
        for plane in range(64):
            carry = differing[plane]
            for digit in range(width):
                carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
            alive &= ~carry  # the counter ran over
            if plane % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
                keep = alive != 0
                if not keep.any():
                    break
                if not keep.all():
                    live, alive = live[keep], alive[keep]
                    differing, counters = differing[:, keep], counters[:, keep]
        else:
            lanes = np.unpackbits(alive.view(np.uint8), bitorder="little").reshape(-1, 64)
            row, lane = np.nonzero(lanes)
            first = live[row] * 64 + lane
            near = np.bitwise_count(prints[first] ^ prints[first + shift]) <= max_bits
            yield first[near], first[near] + shift


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of each pair of places; every place then names its tree's smallest place."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal leading ``keys`` columns stay together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in range(keys):
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            if waiting:
                change[0] |= waiting[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(change)
        if len(cuts):
            if waiting or cuts[-1]:
                yield pa.Table.from_batches([*waiting, batch.slice(0, int(cuts[-1]))])
            waiting = [batch.slice(int(cuts[-1]))]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def close_links(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct prints (column ``print``) with few differing bits.

    Not every close pair is returned, only enough links within each block to
    connect all prints that are connected by close pairs there.
    """
    masks = band_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(n).alias("bands"),
                              F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("key"))
                     for n, m in enumerate(masks)])
    banded = prints.select("print", F.inline(keys))
    blocks = deal_into_blocks(banded, ["bands", "key"], "print", block_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 3):
            values = table.column("print").to_numpy()
            change = np.zeros(len(values), dtype=np.int64)
            for key in ("bands", "key", "block"):
                column = table.column(key).to_numpy()
                change[1:] |= column[1:] != column[:-1]
            root = np.arange(len(values))
            for first, second in close_pairs(values, np.cumsum(change), max_bits):
                root = join_roots(root, first, second)
            linked = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[root[linked]])], names=["a", "b"])

    return (blocks.select("bands", "key", "block", "print").repartition("bands", "key", "block")
            .sortWithinPartitions("bands", "key", "block")
            .mapInArrow(compare, "a long, b long"))


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns (id, fingerprint, component_id) for every row: 16 hexadecimal
    digits, and the smallest id reachable over links, the row's own included.
    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with equal ids are kept; a null id never names a component unless all
    ids of the component are null.  Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = rows.groupBy("print").agg(F.min(id_col).alias("least")).checkpoint()
    joined = connected_components(close_links(distinct, max_bits))
    named = (distinct.join(joined.withColumnRenamed("node", "print"), "print", "left")
             .withColumn("component", F.coalesce("component", "print")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    owners = named.select("print", "component").join(least, "component").select("print", "component_id").checkpoint()
    return rows.join(owners, "print").select(
        id_col, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
