"""Near-duplicate embeddings from inverted lists and product-quantised distances."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components, deal_into_blocks
from orderlens.llm.simhash import join_roots, whole_groups
from orderlens.session import shared_root

SAMPLE_ROWS = 16_384
MOST_CENTRES = 4_096
PROBES = 8
SUBSPACES = 8
CODES = 256
BLOCK_ROWS = 2_048
QUERIES_AT_ONCE = 256


@dataclass
class Index:
    """Centres of the inverted lists, and codebooks for what is left of a vector in each subspace.

    A list's centre is the sum of one of ``centres`` and one of ``offsets``, so
    there can be as many lists as there are pairs of them.
    """

    centres: np.ndarray  # (centres, dimensions)
    offsets: np.ndarray  # (offsets, dimensions)
    codebooks: np.ndarray  # (subspaces, codes, dimensions of a subspace)

    def centre(self, number: int) -> np.ndarray:
        at, offset = divmod(number, len(self.offsets))
        return self.centres[at] + self.offsets[offset]

    def nearest_lists(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Numbers of nearby lists for each row: the nearest pairs of a nearby centre and an offset."""
        near = nearest(rows, self.centres, count)
        if len(self.offsets) == 1:
            return near
        rest = rows[:, None] - self.centres[near]
        scores = ((self.offsets ** 2).sum(axis=1) - 2 * rest @ self.offsets.T + (rest ** 2).sum(axis=2, keepdims=True))
        best = np.argpartition(scores.reshape(len(rows), -1), count - 1, axis=1)[:, :count]
        return np.take_along_axis(near, best // len(self.offsets), axis=1) * len(self.offsets) + best % len(self.offsets)

    def residual_codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest code of every subspace, and the length of the error that the codes leave."""
        codes = np.stack([nearest(part, book, 1)[:, 0] for part, book
                          in zip(self.parts(rest), self.codebooks)], axis=1)
        error = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code
                    in zip(self.parts(rest), self.codebooks, codes.T))
        return codes, np.sqrt(error)

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.split(pad(rows, len(self.codebooks)), len(self.codebooks), axis=1)


def pad(rows: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % multiple)))


def nearest(rows: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each row, in no order."""
    scores = (centres ** 2).sum(axis=1) - 2 * rows @ centres.T
    if count == 1:
        return scores.argmin(axis=1)[:, None]
    return np.argpartition(scores, min(count, len(centres)) - 1, axis=1)[:, :count]


def k_means(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters, started from evenly spread rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        label = nearest(rows, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, label, rows)
        sizes = np.bincount(label, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def merge_close(centres: np.ndarray, sizes: np.ndarray, radius: float) -> np.ndarray:
    """Centres without those within ``radius`` of one with more rows.

    Rows that all lie within ``radius`` of each other are left with one centre.
    """
    left = centres[np.argsort(-sizes, kind="stable")]
    kept = []
    while len(left):
        kept.append(left[0])
        left = left[((left - left[0]) ** 2).sum(axis=1) > radius ** 2]
    return np.array(kept)


def fit_centres(sample: np.ndarray, count: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres of which no two lie within ``radius``, so that a dense group shares one, and what they leave."""
    centres = k_means(sample, count)
    sizes = np.bincount(nearest(sample, centres, 1)[:, 0], minlength=len(centres))
    centres = merge_close(centres, sizes, radius)
    return centres, sample - centres[nearest(sample, centres, 1)[:, 0]]


def fit_index(sample: np.ndarray, lists: int, radius: float, most_centres: int = MOST_CENTRES) -> Index:
    """Fit about ``lists`` lists, and the codes of what they leave of a vector."""
    centres, rest = fit_centres(sample, min(lists, most_centres), radius)
    offsets = np.zeros((1, sample.shape[1]), sample.dtype)
    if lists > most_centres:
        offsets, rest = fit_centres(rest, -(-lists // most_centres), radius)
    return Index(centres, offsets, np.stack([pad_codes(k_means(part, CODES))
                                             for part in np.split(pad(rest, SUBSPACES), SUBSPACES, axis=1)]))


def pad_codes(book: np.ndarray) -> np.ndarray:
    """Repeat the last code of a book with too few codes, so that all books are equally long."""
    return np.pad(book, ((0, CODES - len(book)), (0, 0)), mode="edge")


def unit_rows(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Equally long lists of numbers as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return (rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))).astype(kind)


def linked_pairs(index: Index, centre: np.ndarray, rows: np.ndarray,
                 least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i < j) of the unit rows of one list whose cosine is at least ``least``.

    Rows are held against the codes of the others by table lookup.  A code
    misjudges a cosine by no more than its own error, so a pair is dropped
    only if it can't reach ``least``; the others' cosines are then computed.
    """
    narrow = rows.astype(np.float32)
    codes, error = index.residual_codes(narrow - centre)
    needed = least - error - 1e-4
    for start in range(0, len(rows), QUERIES_AT_ONCE):
        queries = narrow[start:start + QUERIES_AT_ONCE]
        scores = np.repeat((queries @ centre)[:, None], len(rows) - start, axis=1)
        for part, book, code in zip(index.parts(queries), index.codebooks, codes[start:].T):
            scores += (part @ book.T)[:, code]
        i, j = np.nonzero(scores >= needed[start:])
        i, j = i[i < j] + start, j[i < j] + start
        for at in range(0, len(i), 65_536):
            a, b = i[at:at + 65_536], j[at:at + 65_536]
            near = np.einsum("ij,ij->i", rows[a], rows[b]) >= least
            if near.any():
                yield a[near], b[near]


def find_links(vectors: DataFrame, count: int, least: float, most_centres: int = MOST_CENTRES) -> DataFrame:
    """Links among ``count`` distinct vectors (vector, node, copies) of one length: (node, links, other).

    ``links`` counts the rows that one list links to the node, and ``other`` is
    a node that it is connected with there.
    """
    radius = max(2 - 2 * least, 0.0) ** 0.5  # the longest distance of a link
    sample = vectors.select("vector", F.xxhash64("node").alias("order")).orderBy("order").limit(SAMPLE_ROWS)
    index = fit_index(unit_rows(sample.toArrow().column("vector").combine_chunks(), np.float32),
                      int(2 * count ** 0.5) + 1, radius, most_centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = np.sort(index.nearest_lists(unit_rows(batch.column(0), np.float32), PROBES), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(lists.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                    names=["vector", "node", "copies", "lists"])

    kind = vectors.schema["vector"].dataType.simpleString()
    assigned = (vectors.select("vector", "node", "copies")
                .mapInArrow(assign, f"vector {kind}, node long, copies long, lists array<int>").checkpoint())
    blocks = deal_into_blocks(assigned.withColumn("list", F.explode("lists")), ["list"], "node", BLOCK_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in whole_groups(batches, 2):
            place = several.column("list").to_numpy() * 2.0 ** 31 + several.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for start, end in zip(cuts, cuts[1:]):
                yield compare_list(several.slice(start, end - start).combine_chunks())

    def compare_list(members: pa.Table) -> pa.RecordBatch:
        number = members.column("list")[0].as_py()
        node, copies, part = (members.column(c).to_numpy() for c in ("node", "copies", "part"))
        lists = np.array(members.column("lists").to_pylist())
        units = unit_rows(members.column("vector").chunk(0))
        mixed = (part != part[0]).any()
        links = np.zeros(len(node), dtype=np.int64)
        root = np.arange(len(node))
        for a, b in linked_pairs(index, index.centre(number), units, least):
            shared = (lists[a][:, :, None] == lists[b][:, None, :]).any(axis=2)
            first = np.where(shared, lists[a], np.iinfo(np.int32).max).min(axis=1) == number
            first &= (part[a] != part[b]) | (not mixed)
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = join_roots(root, a, b)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(links[linked]),
                                           pa.array(node[root[linked]])], names=["node", "links", "other"])

    return (blocks.select("list", "block", "part", "node", "copies", "lists", "vector")
            .repartition("list", "block").sortWithinPartitions("list", "block")
            .mapInArrow(compare, "node long, links long, other long").checkpoint())


def embedding_components(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id",
                         vector_col: str = "embedding") -> DataFrame:
    """Link vectors by cosine and name the connected component of each.

    Returns (id, n_links, component_id, kept) for every row.  Equal vectors are
    first taken together.  Each distinct vector stands in its ``PROBES`` nearest
    lists, and two vectors are compared in the first list that they share.
    Lists are fitted on at most ``SAMPLE_ROWS`` vectors, hold all of them, and
    grow in number with the square root of the rows.  Vectors of each length are
    searched by themselves.  Vectors that are null, zero, or hold a null or a
    non-finite number link with nothing.  A null id never names a component
    unless all ids of the component are null.  Other columns are ignored.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = (usable.groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where("count > 1").collect()
    found = rows.sparkSession.createDataFrame([], "node long, links long, other long")
    for length, count in sorted(map(tuple, lengths)):
        found = found.union(find_links(distinct.where(F.size("vector") == length), count, least_cosine))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("vector", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")).checkpoint())
    owners = named.groupBy("component").agg(F.min("least").alias("component_id"), F.lit(True).alias("known"))
    result = named.join(owners, "component").select("vector", "n_links", "component_id", "known")
    owner = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("id"))
    return (rows.join(result, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    owner.alias("component_id"), F.col("id").eqNullSafe(owner).alias("kept")))
