"""Best-fit packing of tokenised documents into sequences of a fixed length.

How many documents have each length is a table of at most ``capacity`` rows,
whatever the size of the corpus.  The packing is planned on that table, for
whole sets of equal sequences at once, and each document then finds its place
from its rank among the documents of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.token_counts import BATCH_CHARS, grouped
from orderlens.session import shared_root

# Rows of one length that are ranked together in one task, about.
RANK_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, add the end token and cut what is longer than ``capacity``.

    Returns (id, piece, start, length, ids_crc32).
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from orderlens.llm.tokens import word_encoder

        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            rows, spans = [], []
            at = 0
            for group in grouped(texts, BATCH_CHARS):
                for pieces in encoder.pieces(group):
                    ids = encoder.ids(pieces) + end
                    for start in range(0, len(ids), 4 * capacity):
                        part = ids[start:start + 4 * capacity]
                        rows.append(at)
                        spans.append((start // 4 // capacity, start // 4, len(part) // 4, zlib.crc32(part)))
                    at += 1
            columns = np.array(spans, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *(pa.array(c) for c in columns[1:])],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


@dataclass
class Bins:
    """Equal sequences: how many there are, and the room left in each."""

    first: int
    count: int
    gap: int


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Pack pieces, given only how many there are of each length.

    Pieces above a third of the capacity are matched greedily, at most two to a
    sequence: the longest one left takes the longest partner that fits.  The
    smaller ones follow by length, each into the fullest sequence with room,
    and open a new one when there is none.  Returns runs of equal placements:
    pieces of ``length`` ranked from ``rank`` on, ``each`` to a sequence, fill
    sequences ``first``, ``first`` + 1, ... from ``offset`` on.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    ranks = dict.fromkeys(counts, 0)
    left = {n: c for n, c in counts.items() if c}
    open_bins: list[tuple[int, int, int]] = []  # (gap, first, count), by gap
    used = 0

    def place(length: int, each: int, first: int, count: int, gap: int) -> None:
        runs.append((length, ranks[length], each, first, count, capacity - gap))
        ranks[length] += each * count
        if gap - each * length:
            bisect.insort(open_bins, (gap - each * length, first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest)
        partner = large[fits - 1] if fits else None
        amount = left[longest]
        if partner == longest:
            amount = amount // 2 or 1
            partner = longest if left[longest] > 1 else (large[fits - 2] if fits > 1 else None)
        if partner is not None and partner != longest:
            amount = min(amount, left[partner])
        runs.append((longest, ranks[longest], 1, used, amount, 0))
        ranks[longest] += amount
        left[longest] -= amount
        gap = capacity - longest
        if partner is not None:
            runs.append((partner, ranks[partner], 1, used, amount, longest))
            ranks[partner] += amount
            left[partner] -= amount
            gap -= partner
        if gap:
            bisect.insort(open_bins, (gap, used, amount))
        used += amount
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        while rest:
            at = bisect.bisect_left(open_bins, (length, -1, -1))
            if at == len(open_bins):
                open_bins.append((capacity, used, -(-rest // (capacity // length))))
                used += open_bins[-1][2]
            gap, first, count = open_bins.pop(at)
            each = min(gap // length, rest)
            filled = min(count, rest // each)
            if filled < count:
                bisect.insort(open_bins, (gap, first + filled, count - filled))
            place(length, each, first, filled, gap)
            rest -= each * filled
    return pd.DataFrame(runs, columns=["length", "rank", "each", "first", "count", "offset"],
                        dtype=np.int64).sort_values(["length", "rank"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible.

    Returns (id, piece, start, length, ids_crc32, sequence_id, offset), one row
    for each piece of a document.  A null or empty text is a document of one
    end token.  Repeated rows are packed each, ids may be null, and other
    columns are ignored.  Equal lengths are placed in the order of id and piece.
    """
    shared_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col).checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_bins(counts, capacity)

    # Ranks within a length: parts of a length are ranked alone and moved by the
    # size of the parts before them, so that a common length has no single task.
    parts = max(32, -(-sum(counts.values()) // RANK_ROWS))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
              .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("length", "part").orderBy(id_col, "piece", "ids_crc32")
    ranked = (dealt.withColumn("row", F.row_number().over(within) - 1)
              .join(starts, ["length", "part"]).withColumn("rank", F.col("base") + F.col("row"))
              .select(id_col, "piece", "start", "length", "ids_crc32", "rank"))

    keys = plan["length"].to_numpy(np.int64) << 40 | plan["rank"].to_numpy(np.int64)
    each, first, offset, base = (plan[c].to_numpy(np.int64) for c in ("each", "first", "offset", "rank"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(3).to_numpy()
            rank = batch.column(5).to_numpy()
            run = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            turn = rank - base[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first[run] + turn // each[run]),
                 pa.array(offset[run] + turn % each[run] * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(locate, f"`{id_col}` {kind}, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")
