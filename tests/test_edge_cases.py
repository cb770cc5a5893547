"""Hand-computed cases for the rules that are easy to get subtly wrong.

All rows here are small, made-up inputs built by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.durations import CANCELED_BUT_DELIVERED, STATUS_MISMATCH
from orderlens.operators import cleaning, constraints, measures, profiling, sparkline, warehouse
from orderlens.operators.delivery import METRIC_COLUMNS, with_delivery_metrics
from orderlens.operators.views import customer_sentiment
from orderlens.schemas import RAW_SCHEMAS

T = dt.datetime

ORDER_COLS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
              "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date")


def _order(spark, **change):
    base = {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
            "order_purchase_timestamp": "2018-03-01 10:00:00",
            "order_approved_at": "2018-03-01 12:00:00",
            "order_delivered_carrier_date": "2018-03-03 11:00:00",
            "order_delivered_customer_date": "2018-03-08 09:00:00",
            "order_estimated_delivery_date": "2018-03-10 00:00:00"}
    base.update(change)
    raw = spark.createDataFrame([tuple(base[c] for c in ORDER_COLS)], RAW_SCHEMAS["raw_orders"])
    row = with_delivery_metrics(cleaning.clean_orders(raw)).select(*METRIC_COLUMNS).first()
    return (row["seller_processing_days"], row["carrier_transit_days"],
            row["actual_delivery_days"], row["delivery_variance_days"], row["is_late"],
            row["clean_order_status"])


@pytest.mark.parametrize("change, expected", [
    ({}, (1, 4, 6, -1, 0, "delivered")),
    ({"order_delivered_customer_date": "2018-03-09 12:00:00"}, (1, 6, 8, 0, 0, "delivered")),
    ({"order_delivered_customer_date": "2018-03-10 23:59:59"}, (1, 7, 9, 0, 0, "delivered")),
    ({"order_delivered_customer_date": "2018-03-11 00:00:00"}, (1, 7, 9, 1, 1, "delivered")),
    ({"order_delivered_customer_date": "2018-03-02 11:00:00"}, (1, None, 1, -7, 0, "delivered")),
    ({"order_delivered_customer_date": None}, (1, None, None, None, 0, STATUS_MISMATCH)),
    ({"order_status": "canceled", "order_delivered_customer_date": "2018-03-12 00:00:00"},
     (1, 8, None, 2, 1, CANCELED_BUT_DELIVERED)),
    ({"order_delivered_carrier_date": "2018-03-01 11:00:00"}, (None, 6, 6, -1, 0, "delivered")),
    ({"order_approved_at": None}, (None, 4, 6, -1, 0, "delivered")),
    ({"order_approved_at": "not a date"}, (None, 4, 6, -1, 0, "delivered")),
])
def test_delivery_metrics(spark, change, expected):
    assert _order(spark, **change) == expected


def test_whole_days_truncate_toward_zero(spark):
    raw = spark.createDataFrame([("2018-03-01 23:00:00", "2018-03-02 01:00:00"),
                                 ("2018-03-03 12:00:00", "2018-03-02 00:00:00")], "a string, b string")
    from orderlens.functions.durations import whole_days
    from orderlens.functions.parse import parse_timestamp
    got = [r[0] for r in raw.select(whole_days(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    assert got == [0, -1]


def test_timestamp_parsing(spark):
    from orderlens.functions.parse import parse_timestamp
    df = spark.createDataFrame([(v,) for v in ["junk", "2018-02-30 00:00:00", "2018-02-03",
                                               " 2018-02-03 04:05:06\t", "2018-02-03T04:05:06.5",
                                               "2018", "0000-00-00 00:00:00", "", None]], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got == [None, None, T(2018, 2, 3), T(2018, 2, 3, 4, 5, 6), T(2018, 2, 3, 4, 5, 6, 500000),
                   None, None, None, None]


def test_zip_prefix_and_trim(spark):
    from orderlens.functions.text import strip_ws, zip_prefix
    df = spark.createDataFrame([(v,) for v in ["4195", "4195.0", "123456", None, " 01037\t",
                                               "　x y\n"]], "v string")
    got = df.select(zip_prefix("v").alias("z"), strip_ws("v").alias("t")).collect()
    assert [r.z for r in got][:5] == ["04195", "04195", "123456", None, "01037"]
    assert got[5].t == "x y"


def test_numbers_become_zero_when_bad(spark):
    from orderlens.functions.parse import number_or_zero
    df = spark.createDataFrame([(v,) for v in ["12.5", "x", "nan", None, " 1e3", "Infinity",
                                               "-3", "12.0"]], "v string")
    assert [r[0] for r in df.select(number_or_zero("v")).collect()] == \
        [12.5, 0.0, 0.0, 0.0, 1000.0, 0.0, -3.0, 12.0]


def test_money_rounds_half_away_from_zero(spark):
    from orderlens.functions.parse import to_money
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (None,)], "v double")
    assert [r[0] for r in df.select(to_money("v")).collect()] == \
        [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), None]


def test_review_placeholders(spark):
    raw = spark.createDataFrame(
        [("r1", "o1", 5, None, "\t\n", "2018-01-01 00:00:00", "2018-01-02 00:00:00")],
        RAW_SCHEMAS["raw_order_reviews"])
    row = cleaning.clean_order_reviews(raw).first()
    assert row.review_comment_title == "No Title" and row.review_comment_message == ""


def test_dim_date_attributes(spark):
    row = warehouse.dim_date(spark, "2018-05-06", "2018-05-06").first()
    assert (row.date_key, row.quarter, row.month_name, row.day_of_week, row.is_weekend) == \
        (20180506, "Q2", "May      ", "Sunday   ", 1)
    assert warehouse.dim_date(spark).count() == 1096


def test_dim_customers_takes_smallest_customer_id(spark):
    rows = [("c2", "u1", "01000", "city b", "SB"), ("c1", "u1", "01000", "city a", "SA")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"])
    assert [tuple(r) for r in warehouse.dim_customers(df).collect()] == [("u1", "city a", "SA")]


def test_seller_with_two_cities_breaks_the_key(spark):
    sellers = spark.createDataFrame([("s1", "01000", "a", "X"), ("s1", "01000", "b", "X")],
                                    RAW_SCHEMAS["raw_sellers"])
    dim = warehouse.dim_sellers(sellers)
    assert dim.count() == 2
    found = constraints.check_primary_keys({"dim_sellers": dim}).collect()
    assert [(r.table_name, r.key_value, r.n) for r in found] == [("dim_sellers", "s1", 2)]


def test_geography_maxima_are_independent(spark):
    geo = spark.createDataFrame([("01000", 1.0, 2.0, "z", "A"), ("01000", 3.0, 4.0, "y", "B")],
                                RAW_SCHEMAS["raw_geolocation"])
    row = warehouse.dim_geography(geo).first()
    assert (row.latitude, row.longitude, row.state, row.city) == (2.0, 3.0, "B", "z")


def test_sentiment_weighs_reviews_by_items(spark):
    fact = spark.createDataFrame(
        [("o1", 0, None, None, 0, "s1", "p1", Decimal("1.00")) for _ in range(3)]
        + [("o2", 0, None, None, 0, "s1", "p1", Decimal("1.00"))],
        "order_id string, clean_order_status int, actual_delivery_days int, "
        "delivery_variance_days int, is_late int, seller_id string, product_id string, "
        "total_item_value decimal(10,2)")
    reviews = spark.createDataFrame([("o1", 1), ("o2", 5)], "order_id string, review_score int")
    sellers = spark.createDataFrame([("s1", "X")], "seller_id string, seller_state string")
    products = spark.createDataFrame([("p1", "cat")],
                                     "product_id string, product_category_name_english string")
    view = customer_sentiment(fact, reviews, sellers, products)
    assert view.count() == 4
    rate = measures.negative_review_rate(view).first()
    assert (rate.scored, rate.negative, rate.rate) == (4, 3, 0.75)


def test_negative_rate_without_scores_is_zero(spark):
    view = spark.createDataFrame([("X", None)], "seller_state string, review_score int")
    assert measures.negative_review_rate(view).first().rate == 0.0


def test_duplicate_key_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    out = profiling.duplicate_key_count({"t": (df, "k")}).first()
    assert out.extra_rows == 2


def test_iqr_fences(spark):
    products = spark.createDataFrame(
        [(f"p{i}", None, None, None, None, v, None, None, None)
         for i, v in enumerate(["1", "2", "3", "10"])], RAW_SCHEMAS["raw_products"])
    bounds = {r.column_name: r for r in profiling.iqr_bounds(spark, products).collect()}
    w = bounds["product_weight_g"]
    assert (w.p25, w.p75, w.iqr, w.lower, w.upper) == (1.75, 4.75, 3.0, -2.75, 9.25)
    assert bounds["product_length_cm"].p25 is None
    outliers = profiling.iqr_outliers(spark, products).collect()
    assert [(r.product_id, r.column_name, r.value) for r in outliers] == \
        [("p3", "product_weight_g", 10.0)]


def test_sparkline_scaling_and_points(spark):
    trend = spark.createDataFrame(
        [("S", dt.date(2018, 1, 1), Decimal("10.00")), ("S", dt.date(2018, 1, 2), Decimal("30.00")),
         ("S", dt.date(2018, 1, 4), Decimal("20.00")), ("T", dt.date(2018, 1, 1), Decimal("5.00"))],
        "customer_state string, date date, value decimal(20,2)")
    from pyspark.sql import Window
    w = Window.partitionBy("customer_state")
    trend = trend.withColumn("lo", F.min("value").over(w)).withColumn("hi", F.max("value").over(w))
    coords = sparkline.sparkline_coordinates(trend)
    assert sorted((r.customer_state, r.x, r.y) for r in coords.collect()) == \
        [("S", 0, 0), ("S", 50, 50), ("S", 150, 25), ("T", 0, 0)]
    points = {r.customer_state: r.points for r in sparkline.sparkline_points(coords).collect()}
    assert points == {"S": "0,50 50,0 150,25", "T": "0,50"}
    last = {r.customer_state: (r.x, r.y) for r in sparkline.sparkline_last_point(coords).collect()}
    assert last == {"S": (150, 25), "T": (0, 0)}
    svg = sparkline.sparkline_svg(sparkline.sparkline_points(coords),
                                  sparkline.sparkline_last_point(coords))
    s = {r.customer_state: r.svg for r in svg.collect()}["S"]
    assert s.startswith("data:image/svg+xml;utf8,") and "#" not in s
    assert "viewBox='-7 -7 164 64'" in s and "points='0,50 50,0 150,25'" in s
    assert "cx='150' cy='25'" in s


def test_waterfall_steps_and_bars(spark):
    view = spark.createDataFrame([("c", 2, 8)], "product_category_name_english string, "
                                 "seller_processing_days int, carrier_transit_days int")
    days = measures.waterfall_days(view)
    assert sorted(tuple(r) for r in days.collect()) == [("c", 1, 2.0), ("c", 2, 8.0), ("c", 3, None)]
    bars = measures.waterfall_cumulative(days)
    assert sorted(tuple(r) for r in bars.collect()) == [("c", 1, 0.0, 2.0), ("c", 2, 2.0, 10.0)]


def test_constant_volume_gives_null_correlation(spark):
    view = spark.createDataFrame(
        [("c", Decimal("5.00"), Decimal("10.00"), d) for d in (1, 2, 3)],
        "product_category_name_english string, product_weight_g decimal(10,2), "
        "product_volume_cm3 decimal(10,2), actual_delivery_days int")
    row = measures.volume_vs_delivery(view).first()
    assert row.pairs == 3 and row.volume_days_r is None


def test_column_type_violations(spark):
    long_city = "x" * 51
    tables = {"dim_customers": spark.createDataFrame([("u1", long_city, "SP")],
                                                     "customer_unique_id string, "
                                                     "customer_city string, customer_state string"),
              "dim_products": spark.createDataFrame([("p1", "c", 1.0, 100_000_000.0)],
                                                    "product_id string, "
                                                    "product_category_name_english string, "
                                                    "product_weight_g double, "
                                                    "product_volume_cm3 double")}
    limits = {"dim_customers": (("customer_unique_id", 50), ("customer_city", 50),
                                ("customer_state", 10))}
    decimals = {"dim_products": ("product_weight_g", "product_volume_cm3")}
    got = {(r.table_name, r.column_name): r.violations
           for r in constraints.check_column_types(tables, limits, decimals).collect()}
    assert got[("dim_customers", "customer_city")] == 1
    assert got[("dim_products", "product_volume_cm3")] == 1
    assert got[("dim_products", "product_weight_g")] == 0


def test_fill_review_text_keeps_empty_text(spark):
    df = spark.createDataFrame([(None, ""), ("t", None)],
                               "review_comment_title string, review_comment_message string")
    got = [tuple(r) for r in cleaning.fill_review_text(df).collect()]
    assert got == [("No Title", ""), ("t", "No Message")]


def test_seller_matrix_top_keeps_worst(spark):
    view = spark.createDataFrame(
        [("o1", "s1", "X", 5, 0), ("o2", "s2", "X", 1, 1), ("o3", "s3", "Y", 3, 0)],
        "order_id string, seller_id string, seller_state string, review_score int, is_late int")
    got = [(r.seller_id, r["rank"]) for r in measures.seller_risk_matrix(view, top=2).collect()]
    assert sorted(got, key=lambda t: t[1]) == [("s2", 1), ("s3", 2)]


def test_sized_conf_scales_with_input():
    from orderlens.session import sized_conf
    small = sized_conf(10 * 2**20, 8)
    big = sized_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)


def test_bottleneck_impact_edges(spark):
    fact = spark.createDataFrame(
        [("o1", "p1", 2, 5), ("o1", "p2", 2, 7), ("o2", "p1", 2, None)],
        "order_id string, product_id string, seller_processing_days int, "
        "carrier_transit_days int")
    reviews = spark.createDataFrame([("o1", 1), ("o1", 3), ("o2", 5), ("o3", 4)],
                                    "order_id string, review_score int")
    products = spark.createDataFrame(
        [("p1", Decimal("0.00"), Decimal("10.00")), ("p2", Decimal("0.00"), Decimal("10.00"))],
        "product_id string, product_weight_g decimal(10,2), product_volume_cm3 decimal(10,2)")
    got = {r.driver: r for r in measures.bottleneck_review_impact(fact, reviews, products).collect()}
    assert set(got) == set(measures.BOTTLENECK_DRIVERS)
    # Processing days are constant (2) over 5 pairs: no correlation, no slope.
    assert (got["seller_processing_days"].n, got["seller_processing_days"].r,
            got["seller_processing_days"].slope) == (5, None, None)
    # Transit 5 and 7 each paired with scores 1 and 3: x varies, y independent of x.
    t = got["carrier_transit_days"]
    assert t.n == 4 and abs(t.r) < 1e-12 and abs(t.slope) < 1e-12
    # Weight 0 means unmeasured: no pairs at all.
    assert (got["product_weight_g"].n, got["product_weight_g"].r) == (0, None)
    assert got["product_volume_cm3"].r is None and got["product_volume_cm3"].n == 5


def test_grouped_targets_and_revenue(spark):
    view = spark.createDataFrame([("A", 2, 9), ("A", 4, 5), ("B", None, None)],
                                 "seller_state string, seller_processing_days int, "
                                 "carrier_transit_days int")
    got = sorted(tuple(r) for r in measures.phase_targets(view, by=("seller_state",)).collect())
    assert got == [("A", "carrier_transit", 7.0, 7.0, False),
                   ("A", "seller_processing", 3.0, 3.0, False),
                   ("B", "carrier_transit", None, 7.0, None),
                   ("B", "seller_processing", None, 3.0, None)]
    ex = spark.createDataFrame([("X", Decimal("1.50")), ("X", Decimal("2.25")), ("Y", Decimal("1.00"))],
                               "customer_state string, total_item_value decimal(10,2)")
    rev = sorted(((r.customer_state or ""), r.revenue, r["items"])
                 for r in measures.total_revenue(ex, by=("customer_state",)).collect())
    assert rev == [("", Decimal("4.75"), 3), ("X", Decimal("3.75"), 2), ("Y", Decimal("1.00"), 1)]


def test_payment_item_mismatch_edges(spark):
    items = spark.createDataFrame(
        [("a", Decimal("10.00"), Decimal("2.00")), ("b", Decimal("5.00"), Decimal("0.00")),
         ("c", Decimal("1.00"), Decimal("0.00")), ("d", Decimal("3.00"), Decimal("0.00"))],
        "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    payments = spark.createDataFrame(
        [("a", Decimal("12.00")), ("b", Decimal("5.01")), ("c", Decimal("1.50")),
         ("e", Decimal("7.00"))], "order_id string, payment_value decimal(10,2)")
    got = sorted(tuple(r) for r in measures.payment_item_mismatch(items, payments).collect())
    # a matches, b is within a cent, c is paid 0.50 more, d has no payment, e has no items.
    assert got == [("c", Decimal("1.00"), Decimal("1.50"), Decimal("0.50")),
                   ("d", Decimal("3.00"), Decimal("0.00"), Decimal("-3.00")),
                   ("e", Decimal("0.00"), Decimal("7.00"), Decimal("7.00"))]
