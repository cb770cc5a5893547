"""City names, level shifts, odd measures and penalties against brute force, mostly on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.operators import anomalies, places, sparkline
from orderlens.plans import reports
from orderlens.plans.star import Star


def letters(city: str) -> str:
    plain = unicodedata.normalize("NFD", city.lower())
    return "".join(c for c in plain if c.isalnum() and not unicodedata.combining(c))


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:n] + b[n + 1:] == a for n in range(len(b))) and len(b) == len(a) + 1
    apart = [n for n in range(len(a)) if a[n] != b[n]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def unified(rows: list[tuple]) -> dict:
    """City names of (zip, city, state) rows by comparing all pairs."""
    counts, zips = Counter(), defaultdict(set)
    for zip_code, city, state in rows:
        if city is not None and state is not None and letters(city):
            counts[state, city] += 1
            zips[state, letters(city)] |= {zip_code} - {None}
    group = {name: name for name in zips}
    for a, b in itertools.combinations(zips, 2):
        if a[0] == b[0] and one_edit(a[1], b[1]) and zips[a] & zips[b]:
            old, new = group[a], group[b]
            group = {name: new if of == old else of for name, of in group.items()}
    best = {}
    for (state, city), n in counts.items():
        best.setdefault(group[state, letters(city)], []).append((-n, city.encode(), city))
    return {(state, city): (min(best[group[state, letters(city)]])[2], n) for (state, city), n in counts.items()}


def test_cities_of_made_up_spellings(spark):
    draw = random.Random(1)
    names = ["São Xe", "sao xe", "SAO-XE", "sao ex", "sa xe", "sao xen", "soa xe", "Ça", "ca", "c", "ab", "ba", "", "--", None, "Belo", "belo 2", "bello"]
    rows = [(draw.choice(["1", "2", "3", None]), draw.choice(names), draw.choice(["A", "B", None])) for _ in range(160)]

    def table(kind: str, part: list[tuple]):
        return spark.createDataFrame(part, f"{kind}_zip_code_prefix string, {kind}_city string, {kind}_state string")

    found = places.city_name_unify(table("customer", rows[:60]), table("seller", rows[60:90]), table("geolocation", rows[90:]))
    assert {(r.state, r.city): (r.city_name, r.rows) for r in found.collect()} == unified(rows)


def test_cities_of_the_odd_tables(spark, odd_dir):
    star = Star.from_raw(spark, odd_dir)
    rows = [tuple(r) for table, kind in ((star.customers, "customer"), (star.sellers, "seller"), (star.geolocation, "geolocation"))
            for r in table.select(f"{kind}_zip_code_prefix", f"{kind}_city", f"{kind}_state").collect()]
    assert {(r.state, r.city): (r.city_name, r.rows) for r in reports.city_name_unify(spark, odd_dir).collect()} == unified(rows)


def test_breaks_equal_all_splits():
    draw = random.Random(2)

    def level(counts: list[int]) -> float:
        return -sum(counts) * math.log(sum(counts) / len(counts)) if sum(counts) else 0.0

    for _ in range(150):
        size = draw.randrange(0, 17)
        counts = [draw.choice([0, 1, 5, 5, 9]) * (1 + (n > 6) * draw.randrange(2)) for n in range(size)]
        splits = [at for k in range(4) for at in itertools.combinations(range(4, size - 3), k) if all(b - a >= 4 for a, b in zip(at, at[1:]))]
        costs = {at: sum(level(counts[a:b]) for a, b in zip((0, *at), (*at, size))) + 3 * len(at) * math.log(size) for at in splits if size >= 4}
        lowest = min(costs.values(), default=0)
        want = min((at for at in costs if costs[at] < lowest + 1e-7), key=lambda at: (len(at), at), default=())
        assert tuple(at for at, *_ in anomalies.level_breaks(counts)) == want


def test_planted_shifts_are_found_by_state(spark):
    draw = random.Random(3)
    monday, rows = dt.date(2018, 1, 1), []
    for week in range(40):
        for state, orders in (("even", 20), ("up", 12 if week < 25 else 36), ("gone", 15 if week < 10 else 0)):
            rows += [(f"{state}{week}-{n}", dt.datetime.combine(monday, dt.time(9)) + dt.timedelta(7 * week + draw.randrange(7)), state)
                     for n in range(orders)]
    # A day before the first and one after the last whole week belong to no week.
    rows += [("first", dt.datetime(2017, 12, 30), "up"), ("last", dt.datetime(2018, 10, 9), "up"), ("none", None, "up")]
    table = spark.createDataFrame(rows, "customer_id string, order_purchase_timestamp timestamp_ntz, customer_state string")
    found = anomalies.order_level_shifts(table, table).collect()
    assert {(r.customer_state, r.week, r.before, r.after) for r in found} == {
        ("up", monday + dt.timedelta(7 * 25), 12.0, 36.0), ("gone", monday + dt.timedelta(70), 15.0, 0.0)}
    assert anomalies.order_level_shifts(table.limit(0), table).count() == 0
    assert anomalies.order_level_shifts(table.where("order_purchase_timestamp < '2018-02-01'"), table).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.05])
@pytest.mark.parametrize("tied", [0.7, 0.95])
def test_heavy_but_tiny_products_are_odd(spark, share, tied):
    draw = np.random.default_rng(4)
    # Correlations: `tied` between weight and each size; sizes among each other tied**2 or more.
    weight = draw.normal(size=2_000)
    sizes = tied * weight[:, None] + (1 - tied ** 2) ** 0.5 * draw.normal(size=(2_000, 3))
    odd = int(2_000 * share)
    weight[:odd], sizes[:odd] = 1.2816, -1.2816
    rows = np.exp(np.column_stack([7 + 1.1 * weight, 3 + 0.4 * sizes]))
    schema = "product_id string, " + ", ".join(f"{name} double" for name in anomalies.MEASURES)

    def oddness(table: np.ndarray) -> list[float]:
        df = spark.createDataFrame([(str(n), *row) for n, row in enumerate(table.tolist())], schema)
        found = {int(r.product_id): r.oddness for r in anomalies.odd_product_measures(df).collect()}
        return [found[n] for n in range(len(table))]

    found = oddness(rows)
    assert min(found[:odd]) > np.quantile(found[odd:], 0.99)
    assert np.allclose(found, oddness(rows * [0.001, 1, 1 / 2.54, 1]), atol=1e-3)


def test_measures_of_few_or_equal_products(spark):
    schema = "product_id string, " + ", ".join(f"{name} double" for name in anomalies.MEASURES)
    equal = spark.createDataFrame([("a", 5.0, 1.0, 1.0, 1.0)] * 3 + [("zero", 0.0, 1.0, 1.0, 1.0)], schema)
    assert [r.oddness for r in anomalies.odd_product_measures(equal).collect()] == [0.0] * 3
    assert anomalies.odd_product_measures(equal.limit(0)).count() == 0


def test_penalties_equal_their_report(spark, odd_dir):
    penalties = {r[0]: r.penalty for r in reports.late_review_penalty(spark, odd_dir).collect()}
    found = reports.late_penalty_interval(spark, odd_dir).collect()
    assert {r[0] for r in found} == set(penalties)
    for row in found:
        assert row.penalty == pytest.approx(penalties[row[0]]) and (row.penalty is None) == (row.low is None) == (row.high is None)
        assert row.penalty is None or row.low <= row.high


def test_sampled_sparklines_keep_their_shape(spark, medium_dir):
    draw = random.Random(6)
    for size in (3, 150, 151, 152, 400, 5_000):
        series = [(n, draw.gauss(0, 1) + 5 * math.sin(n / 40)) for n in range(size)]
        kept = sparkline.largest_triangles(series, 150)
        assert len(kept) == min(size, len(kept)) <= 150 and kept == sorted(kept) and set(kept) <= set(series)
        assert {series[0], series[-1], min(series, key=lambda p: p[1]), max(series, key=lambda p: p[1])} <= set(kept)
    # A straight line between the points that stay is near to those left out.
    smooth = [(n, math.sin(n / 80)) for n in range(3_000)]
    kept = sparkline.largest_triangles(smooth, 150)
    assert np.abs(np.interp(range(3_000), *zip(*kept)) - [y for _, y in smooth]).max() < 0.05
    whole = reports.sparkline_coordinates(spark, medium_dir).collect()
    found = reports.sparkline_sampled(spark, medium_dir).collect()
    assert set(found) <= set(whole) and max(Counter(r.customer_state for r in found).values()) <= 150
    assert max(Counter(r.customer_state for r in whole).values()) > 150


def test_audit_reads_each_table_once(spark, small_dir):
    plan = reports.eda_quality_audit(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 6
