"""Exact and approximate quantiles of many columns at once.

Exact quantiles use linear interpolation between the values at ranks
floor(1 + q(n-1)) and ceil(1 + q(n-1)).  Instead of Spark's ``percentile``
(which merges every distinct value of a group into one task), values are
collapsed to (value, count) pairs, given a distributed running count, and
the few rows whose rank range covers a target rank are picked out.
Approximate quantiles use the bounded-memory sketch of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_total
from orderlens.session import shared_root

# Rank error of the approximate sketch is 1 / APPROX_ACCURACY of the count.
APPROX_ACCURACY = 10_000


def _label(q: float) -> str:
    return f"p{round(q * 100):02d}"


def counted_values(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, _c) with _c the number of input rows holding the value.

    Checkpointed, so the range sampling, the running count and any moments
    computed from it read this compact table instead of scanning the input
    again.
    """
    shared_root(values.sparkSession)
    return (values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
            .checkpoint(eager=True))


def moments_from_counts(freq: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max from (value, count) pairs.

    Two passes over the compact table: the means first, then the centred sum
    of squares, which keeps the deviation accurate when the mean is large.
    """
    v, c = F.col(value), F.col("_c")
    first = (freq.groupBy(*keys).agg(F.sum(c).alias("count"), (F.sum(c * v) / F.sum(c)).alias("_mean"),
                                     F.min(v).alias("min"), F.max(v).alias("max"))
             # A constant column has exactly its value as mean (and deviation 0).
             .withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min"))
                         .otherwise(F.col("_mean"))).drop("_mean"))
    # Groups are columns of tables here: few enough to send their means to every task.
    spread = (freq.join(F.broadcast(first.select(*keys, "mean")), keys).groupBy(*keys)
              .agg(F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_m2")))
    return first.join(spread, keys).select(
        *keys, F.col("count").cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_m2") / (F.col("count") - 1))).alias("stddev"),
        "min", "max")


def exact_quantiles(values: DataFrame, keys: list[str], value: str,
                    probs: tuple[float, ...], counted: bool = False) -> DataFrame:
    """One row per key group with a column ``pNN`` per probability (null-free input).

    With ``counted=True`` the input is already the output of ``counted_values``.
    """
    freq = values if counted else counted_values(values, keys, value)
    # Every row learns its group's size along with its running count, so the
    # rows at the wanted ranks are picked without a join on the few group keys.
    cum = running_total(freq, [F.col(value).asc()], "_c", "_cum", tuple(keys), whole="_n")
    picked = []
    for q in probs:
        place = F.lit(1.0) + F.lit(float(q)) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            here = (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))
            picked.append(F.max(F.when(here, F.col(value))).alias(f"{_label(q)}_{side}"))
        picked.append(F.max(place - F.floor(place)).alias(f"{_label(q)}_part"))
    found = cum.groupBy(*keys).agg(*picked)
    return found.select(*keys, *[
        (F.col(f"{p}_lo") + F.col(f"{p}_part") * (F.col(f"{p}_hi") - F.col(f"{p}_lo"))).alias(p)
        for p in map(_label, probs)])


def approx_quantiles(values: DataFrame, keys: list[str], value: str,
                     probs: tuple[float, ...], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Like ``exact_quantiles`` from a mergeable sketch (rank error 1/accuracy)."""
    sketch = F.percentile_approx(value, list(probs), accuracy).alias("_qs")
    return values.groupBy(*keys).agg(sketch).select(
        *keys, *[F.col("_qs")[i].alias(_label(q)) for i, q in enumerate(probs)])
