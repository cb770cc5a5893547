"""Text quality from a factorisation machine over words, structure and size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.arrays import (DIGIT, KINDS, SPACE, STOP, SYMBOL, UPPER, distinct, row_sums, text_bytes,
                                  windows, word_hashes)

BUCKETS = 1 << 14
FACTORS = 8
SAMPLE_ROWS = 10_000
ROWS_AT_ONCE = 1_000
STATISTICS = 10

# A text with fewer words gives each no more weight than this many would have.
FEW_WORDS = 25


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text (row, bucket) and its structure statistics and size."""
    data, bounds = text_bytes(column)
    seen, words = [], np.zeros(len(column), dtype=np.int64)
    for start, end in windows(data):
        row, hashes = word_hashes(data, bounds, start, end)
        words += np.bincount(row, minlength=len(column))
        seen.append(distinct(row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)))
    keys = distinct(np.concatenate(seen)) if seen else np.zeros(0, np.int64)
    rows, buckets = keys // BUCKETS, keys % BUCKETS

    kinds = KINDS[data]
    size = np.maximum(np.diff(bounds), 1)
    share = [row_sums((kinds & kind) > 0, bounds) / size for kind in (UPPER, DIGIT, SPACE, STOP, SYMBOL)]
    different = np.bincount(rows, minlength=len(column))
    lines = row_sums(data == ord("\n"), bounds) + 1
    statistics = np.stack([
        *share,
        np.minimum(share[4] * 10, 1),
        different / np.maximum(np.minimum(words, BUCKETS), 1),
        np.minimum(words / size * 5, 2),
        np.log1p(lines) / 10,
        np.log1p(size) / 20,
    ], axis=1)
    return rows, buckets, statistics.astype(np.float32)


@dataclass
class FactorisationMachine:
    """A linear score plus all pairwise interactions, by way of ``FACTORS`` numbers a feature."""

    bias: float
    linear: np.ndarray  # (BUCKETS + STATISTICS,)
    factors: np.ndarray  # (BUCKETS + STATISTICS, FACTORS)

    def sums(self, rows: np.ndarray, buckets: np.ndarray,
             statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, factor sums and each text's weight of a word, in time linear in the features.

        The sum over all pairs is half the square of the sum less the sum of
        the squares, for each factor.
        """
        count = len(statistics)
        weight = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=count), FEW_WORDS)).astype(np.float32)
        total, squares = statistics @ self.factors[BUCKETS:], statistics ** 2 @ self.factors[BUCKETS:] ** 2
        score = self.bias + statistics @ self.linear[BUCKETS:]
        score += weight * np.bincount(rows, self.linear[buckets], minlength=count)
        for factor in range(FACTORS):
            value = self.factors[buckets, factor]
            total[:, factor] += weight * np.bincount(rows, value, minlength=count)
            squares[:, factor] += weight ** 2 * np.bincount(rows, value ** 2, minlength=count)
        return score + (total ** 2 - squares).sum(axis=1) / 2, total, weight

    def probabilities(self, column: pa.Array) -> np.ndarray:
        scores = [self.sums(*features(column.slice(at, ROWS_AT_ONCE)))[0]
                  for at in range(0, len(column), ROWS_AT_ONCE)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores or [np.zeros(0)]), -30, 30)))


def fit_machine(rows: np.ndarray, buckets: np.ndarray, statistics: np.ndarray, labels: np.ndarray,
                updates: int = 600, batch: int = 200, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit a machine to 0/1 labels by at least ``updates`` steps of stochastic gradient descent.

    Each number has its own step size, which falls with the gradients seen.
    """
    random = np.random.default_rng(7)
    width = BUCKETS + STATISTICS
    model = FactorisationMachine(0.0, np.zeros(width, np.float32),
                                 random.normal(0, 0.02, (width, FACTORS)).astype(np.float32))
    linear_steps, factor_steps, bias_steps = np.full(width, 1e-6), np.full((width, FACTORS), 1e-6), 1e-6
    starts = np.searchsorted(rows, np.arange(len(labels) + 1))
    for _ in range(-(-updates * batch // len(labels))):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = starts[chosen + 1] - starts[chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            place = np.arange(sizes.sum()) + np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes)
            bucket, extra = buckets[place], statistics[chosen]
            score, total, weight = model.sums(row, bucket, extra)
            wrong = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)

            touched, inverse = np.unique(bucket, return_inverse=True)
            force = (wrong * weight)[row]
            linear = np.zeros(len(touched) + STATISTICS)
            linear[:-STATISTICS] = np.bincount(inverse, force, minlength=len(touched))
            linear[-STATISTICS:] = wrong @ extra
            at_all = np.append(touched, np.arange(BUCKETS, width))
            factors = np.zeros((len(at_all), FACTORS))
            for factor in range(FACTORS):
                pull = force * (total[row, factor] - weight[row] * model.factors[bucket, factor])
                factors[:-STATISTICS, factor] = np.bincount(inverse, pull, minlength=len(touched))
            own = model.factors[BUCKETS:]
            factors[-STATISTICS:] = (extra * wrong[:, None]).T @ total - (wrong @ extra ** 2)[:, None] * own
            linear += decay * model.linear[at_all]
            factors += decay * model.factors[at_all]
            linear_steps[at_all] += linear ** 2
            factor_steps[at_all] += factors ** 2
            bias_steps += wrong.sum() ** 2
            model.linear[at_all] -= (rate * linear / np.sqrt(linear_steps[at_all])).astype(np.float32)
            model.factors[at_all] -= (rate * factors / np.sqrt(factor_steps[at_all])).astype(np.float32)
            model.bias -= rate * wrong.sum() / math.sqrt(bias_steps)
    return model


def is_held_out(id_column: Column) -> Column:
    """A fixed quarter of all ids, whose labels are never learnt."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn 0/1 labels from at most ``sample_rows`` labelled rows that aren't held out.

    The rows are drawn by a hash of their id.  Without any label, every text
    scores one half.
    """
    order = F.xxhash64(id_col)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(F.col(id_col)))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), order.alias("order"))
              .orderBy("order", "id").limit(sample_rows).select("id", "label"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets, statistics = features(batch.column(0))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(cuts), pa.array(buckets.astype(np.int32))),
                 pa.array(list(statistics), pa.list_(pa.float32()))], names=["label", "buckets", "statistics"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (texts.join(F.broadcast(chosen), "id").select("text", "label")
             .mapInArrow(extract, "label double, buckets array<int>, statistics array<float>").toArrow())
    if not found.num_rows:
        return FactorisationMachine(0.0, np.zeros(BUCKETS + STATISTICS, np.float32),
                                    np.zeros((BUCKETS + STATISTICS, FACTORS), np.float32))
    buckets = found.column("buckets").combine_chunks()
    rows = np.repeat(np.arange(len(buckets)), np.asarray(buckets.value_lengths()))
    statistics = found.column("statistics").combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS)
    return fit_machine(rows, buckets.flatten().to_numpy().astype(np.int64), statistics,
                       found.column("label").to_numpy())


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """Probability of label 1 for a text column; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(column), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """Score every whole text.

    Returns (id, held_out, score, predicted): predicted is 1 from ``threshold``
    on.  Only the text is an input of the score, so equal texts have equal
    scores.  Null and empty texts get a score too; other columns are ignored.
    """
    model = train_quality_model(docs, labels, id_col, text_col)
    return (docs.select(F.col(id_col), is_held_out(F.col(id_col)).alias("held_out"),
                        quality_score(model, F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
