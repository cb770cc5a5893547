"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np

from orderlens.plans import reports


def test_approx_monthly_order_volume_within_five_percent(spark, medium_dir):
    from orderlens.operators import measures
    from orderlens.plans.star import Star
    view = Star.from_raw(spark, medium_dir).executive
    exact = {(r.month, r.customer_state): r.orders for r in
             measures.monthly_order_volume(view, by=("customer_state",)).collect()}
    approx = {(r.month, r.customer_state): r.orders for r in
              reports.approx_monthly_order_volume(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_approx_describe_within_rank_error(spark, small_dir):
    exact = {(r.table_name, r.column_name): r for r in
             reports.describe_numeric(spark, small_dir).collect()}
    approx = {(r.table_name, r.column_name): r for r in
              reports.approx_describe_numeric(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        if e["count"]:
            assert abs(a.mean - e.mean) <= 1e-9 * max(1, abs(e.mean))


def test_approx_iqr_bounds_consistent(spark, medium_dir):
    from orderlens.operators.profiling import measure_values
    from orderlens.sources.raw import RawTables
    values = measure_values(RawTables(spark, medium_dir).products).collect()
    for r in reports.approx_iqr_bounds(spark, medium_dir).collect():
        vals = np.sort(np.array([v.value for v in values if v.column_name == r.column_name]))
        assert np.quantile(vals, 0.24) - 1e-9 <= r.p25 <= np.quantile(vals, 0.26) + 1e-9
        assert np.quantile(vals, 0.74) - 1e-9 <= r.p75 <= np.quantile(vals, 0.76) + 1e-9
        assert r.iqr == r.p75 - r.p25
        assert r.lower == r.p25 - 1.5 * r.iqr and r.upper == r.p75 + 1.5 * r.iqr
