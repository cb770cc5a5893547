"""Mixing documents so that each domain gets its share of all tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.language_id import text_posteriors
from orderlens.llm.text_classes import TextClasses, fit_text_classes
from orderlens.llm.token_counts import grouped
from orderlens.session import shared_root

LABELLED_ROWS = 20_000
MOST_STEPS = 60
TOLERANCE = 1e-3

# Characters whose tokens are counted together: more of them repeat more words.
COUNTED_CHARS = 16_000_000


def token_totals(column: pa.Array, tokenizer_path: str) -> np.ndarray:
    """Tokens of each text; a null text has none."""
    from orderlens.llm.tokens import word_encoder

    encoder = word_encoder(tokenizer_path)
    groups = grouped(column.fill_null("").to_pylist(), COUNTED_CHARS)
    return np.concatenate([np.zeros(0, np.int64), *map(encoder.counts, groups)])


def rates(posteriors: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Every document's rate after the given steps, each followed by a return to ``least`` or more."""
    rate = np.full(len(posteriors), max(least, 1.0))
    for step in steps:
        rate = np.maximum(rate - posteriors @ step, least)
    return rate


def fit_steps(measured: DataFrame, targets: np.ndarray, least: float) -> tuple[np.ndarray, float, float]:
    """Projected gradient descent on the squared misses of the domains' token totals.

    ``measured`` has (tokens, posterior).  A document's rate follows from its
    posterior and the steps so far, so only one number for each domain goes to
    the tasks and comes back in a step, whatever the number of documents.
    Returns the steps, ``least``, and the largest miss as a share of all tokens.
    """
    size = len(targets)
    cells = [F.sum(F.col("tokens") * F.col("posterior")[a] * F.col("posterior")[b]).alias(f"m{a}_{b}")
             for a in range(size) for b in range(size)]
    overlap = np.array(list(measured.agg(*cells).first()), dtype=float).reshape(size, size)
    scale = np.maximum(np.diag(overlap), 1e-9)
    root = np.sqrt(scale)
    rate = 1 / np.linalg.eigvalsh(overlap / np.outer(root, root)).max()
    steps = np.zeros((0, size))
    for _ in range(MOST_STEPS):
        known = steps

        @F.arrow_udf("double")
        def current(posterior: pa.Array) -> pa.Array:
            return pa.array(rates(posterior.flatten().to_numpy().reshape(-1, size), known, least))

        rated = measured.withColumn("expected", F.col("tokens") * current("posterior"))
        totals = np.array(list(rated.agg(*[F.sum(F.col("expected") * F.col("posterior")[n])
                                           for n in range(size)]).first()), dtype=float)
        miss = totals - targets
        left = float(np.abs(miss).max() / targets.sum())
        if left <= TOLERANCE:
            break
        steps = np.vstack([steps, rate * miss / scale])
    return steps, least, left


class Mixture:
    """A fitted mixture: classes of texts, and the rate of documents by their posteriors."""

    def __init__(self, model: TextClasses, steps: np.ndarray, least: float, miss: float = 0.0):
        self.model, self.steps, self.least, self.miss = model, steps, least, miss

    def rate(self, text: Column) -> Column:
        """How often a document with this text should appear on average."""
        if not self.model.names:
            return F.lit(1.0)

        @F.arrow_udf("double")
        def compute(column: pa.Array) -> pa.Array:
            return pa.array(rates(text_posteriors(self.model, column), self.steps, self.least))

        return compute(text)

    def known_rate(self, posterior: Column) -> Column:
        """The same rate from posteriors that are already known."""
        if not self.model.names:
            return F.lit(1.0)

        @F.arrow_udf("double")
        def compute(column: pa.Array) -> pa.Array:
            return pa.array(rates(column.flatten().to_numpy().reshape(len(column), -1), self.steps, self.least))

        return compute(posterior)


def learn_domains(labelled: DataFrame, id_col: str, text_col: str, domain_col: str,
                  labelled_rows: int = LABELLED_ROWS) -> TextClasses:
    """Learn the domains from about ``labelled_rows`` texts, drawn by a hash of their ids, or all if there are fewer."""
    known = labelled.where(F.col(text_col).isNotNull() & F.col(domain_col).isNotNull())
    share = labelled_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64(F.lit("labelled"), id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit_text_classes(known, text_col, domain_col)


def measure_documents(docs: DataFrame, model: TextClasses, tokenizer_path: str, id_col: str, text_col: str) -> DataFrame:
    """Every document's tokens and domain posteriors: (id, chance, tokens, posterior)."""
    shared_root(docs.sparkSession)

    @F.arrow_udf("struct<tokens: long, posterior: array<double>>")
    def measure(column: pa.Array) -> pa.Array:
        posterior = pa.array(list(text_posteriors(model, column)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(token_totals(column, tokenizer_path)), posterior],
                                          names=["tokens", "posterior"])

    return (docs.select(F.col(id_col).alias("id"), chance(id_col, text_col).alias("chance"), measure(text_col).alias("m"))
            .select("id", "chance", "m.tokens", "m.posterior").checkpoint())


def fit_mixture(measured: DataFrame, model: TextClasses, weights: dict[str, float], least: float = 0.0,
                total_tokens: float | None = None) -> Mixture:
    """Fit document rates with which the expected tokens of each domain match ``weights``.

    ``measured`` comes from ``measure_documents`` with the same ``model``.  No
    rate is below ``least``.  ``total_tokens`` is the size of the mixture; by
    default no domain has to shrink.  Domains without weight get weight 0, and
    weights of domains that the model doesn't know are left out.  ``miss`` of
    the result is the largest difference that is left, as a share of all tokens.
    """
    share = np.array([max(weights.get(name, 0.0), 0.0) for name in model.names])
    if not share.sum():
        return Mixture(model, np.zeros((0, len(share))), least)
    share /= share.sum()
    found = measured.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("posterior")[n]), F.lit(0.0))
                           for n in range(len(share))]).first()
    available = np.array(list(found), dtype=float)
    if not available.sum():
        return Mixture(model, np.zeros((0, len(share))), least)
    if total_tokens is None:
        total_tokens = (available[share > 0] / share[share > 0]).max()
    return Mixture(model, *fit_steps(measured, share * total_tokens, least))


def chance(id_col: str, text_col: str) -> Column:
    """A number from 0 to 1 that is the same for the same row in every run."""
    return F.pmod(F.xxhash64(F.lit("copies"), id_col, text_col), F.lit(1 << 30)) / float(1 << 30)


def copies(rate: Column, drawn: Column) -> Column:
    """A whole number of copies whose average is ``rate``."""
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mix_documents(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeat or drop documents by their rates; the columns stay as they are.

    A null text counts as empty and has the rate of an even posterior.
    Repeated rows get equal numbers of copies.
    """
    given = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                        copies(mixture.rate(F.col(text_col)), chance(id_col, text_col)).alias("copies"))
    # A filter on the copies would have each text classified twice, once below the filter and once above.
    repeated = given.select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
    return repeated.select("row.*")


def document_rates(measured: DataFrame, mixture: Mixture, id_col: str = "doc_id") -> DataFrame:
    """Every measured document's rate and number of copies: (id, rate, copies)."""
    rated = measured.select(F.col("id").alias(id_col), "chance", mixture.known_rate(F.col("posterior")).alias("rate"))
    return rated.select(id_col, "rate", copies(F.col("rate"), F.col("chance")).alias("copies"))
