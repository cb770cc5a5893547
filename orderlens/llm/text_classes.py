"""Naive Bayes classes of texts from their byte triples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import LOWER, text_bytes

BUCKETS = 1 << 15
BYTES_AT_ONCE = 1_000_000


def triples(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every three neighbouring bytes of a row, case of A-Z ignored."""
    low = LOWER[data]
    for start in range(0, max(len(data) - 2, 0), BYTES_AT_ONCE):
        part = low[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31)) * np.uint32(2654435761)
        bucket = ((mixed + part[2:] * np.uint32(40503)) >> np.uint32(8)) % np.uint32(BUCKETS)
        # The last two bytes of a row begin no triple in it.
        sizes = np.diff(np.clip(bounds, start, start + len(bucket)))
        row = np.repeat(np.arange(len(sizes)), sizes)
        ends = bounds[(bounds > start) & (bounds < start + len(bucket) + 2)] - start
        inside = np.ones(len(bucket) + 2, dtype=bool)
        inside[ends - 1] = inside[np.maximum(ends - 2, 0)] = False
        yield row[inside[:-2]], bucket[inside[:-2]]


@dataclass
class TextClasses:
    """Log probabilities of the byte triples of each class."""

    names: list[str]
    weights: np.ndarray  # (buckets, classes)

    def log_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text under each class, and its number of triples."""
        data, bounds = text_bytes(column)
        total = np.zeros((len(column), len(self.names)))
        count = np.zeros(len(column), dtype=np.int64)
        weights = np.ascontiguousarray(self.weights.T)
        for row, bucket in triples(data, bounds):
            count += np.bincount(row, minlength=len(column))
            for at in range(len(self.names)):
                total[:, at] += np.bincount(row, weights[at].take(bucket), minlength=len(column))
        return total, count


def fit_text_classes(rows: DataFrame, text_col: str, class_col: str) -> TextClasses:
    """Count the byte triples of all texts of each class; rows without text or class are left out.

    The counts reach the driver as at most ``BUCKETS`` numbers for each class.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names, codes = np.unique(batch.column(1).to_numpy(zero_copy_only=False).astype(str),
                                     return_inverse=True)
            for row, bucket in triples(*text_bytes(batch.column(0))):
                both = np.bincount(codes[row] * BUCKETS + bucket, minlength=len(names) * BUCKETS)
                for name, part in zip(names.tolist(), both.reshape(-1, BUCKETS)):
                    found[name] = found.get(name, 0) + part
        for name, part in found.items():
            at = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(part[at])],
                names=["name", "bucket", "n"])

    known = rows.where(F.col(text_col).isNotNull() & F.col(class_col).isNotNull())
    counted = (known.select(text_col, F.col(class_col).cast("string"))
               .mapInArrow(count, "name string, bucket long, n long")
               .groupBy("name", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, codes = np.unique(counted.column("name").to_numpy().astype(str), return_inverse=True)
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counted.column("bucket").to_numpy(), codes] += counted.column("n").to_numpy()
    return TextClasses(names.tolist(), np.log(table / table.sum(axis=0)))


def soft_max(scores: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to the exponentials of each row's scores."""
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)
