"""Distributed ranks and quantiles agree with a direct computation."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.quantiles import approx_quantiles, exact_quantiles
from orderlens.operators.ranking import rank_rows, running_total


def _values(spark, seed: int):
    rng = random.Random(seed)
    rows = []
    for key in ("a", "b", "c"):
        n = rng.randint(1, 400)
        pool = [rng.choice([0.0, 1.0, 2.5, -3.0]) for _ in range(n // 2)] + \
               [rng.uniform(-100, 100) for _ in range(n - n // 2)]
        rows += [(key, v) for v in pool]
    return spark.createDataFrame(rows, "k string, v double"), rows


def test_exact_quantiles_match_linear_interpolation(spark):
    for seed in (1, 2, 3):
        df, rows = _values(spark, seed)
        got = {r.k: r for r in exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.75)).collect()}
        for key in ("a", "b", "c"):
            vals = np.array([v for k, v in rows if k == key])
            for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                assert abs(getattr(got[key], col) - np.quantile(vals, q)) < 1e-9


def test_approx_quantiles_within_rank_error(spark):
    df, rows = _values(spark, 4)
    got = {r.k: r for r in approx_quantiles(df, ["k"], "v", (0.25, 0.75)).collect()}
    for key in ("a", "b", "c"):
        vals = np.sort(np.array([v for k, v in rows if k == key]))
        for q, col in ((0.25, "p25"), (0.75, "p75")):
            lo, hi = np.quantile(vals, max(0, q - 0.01)), np.quantile(vals, min(1, q + 0.01))
            v = getattr(got[key], col)
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_rank_rows_is_consecutive_and_ordered(spark):
    rng = random.Random(7)
    rows = [(f"s{i:04d}", rng.choice([None, 1.0, 2.0, 3.5]), rng.choice(["A", "B"]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id string, score double, grp string")
    ranked = rank_rows(df, [F.col("score").asc_nulls_last(), F.col("id").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [r.id for r in sorted(ranked, key=lambda r: r["rank"])] == [r[0] for r in expected]
    per_group = rank_rows(df, [F.col("id").desc()], partition_by=("grp",)).collect()
    for g in ("A", "B"):
        ids = sorted((r for r in per_group if r.grp == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in ids] == list(range(1, len(ids) + 1))
        assert [r.id for r in ids] == sorted((r[0] for r in rows if r[2] == g), reverse=True)


def test_running_total_with_weights(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 101)], "v int, w int")
    got = sorted((r.v, r.cum) for r in running_total(df, [F.col("v").asc()], "w", "cum").collect())
    total = 0
    for v, cum in got:
        total += v % 3
        assert cum == total
