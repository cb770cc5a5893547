"""Routes, causes of lateness, complaint terms, and limits that used to lose data."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.operators.routes import (FREIGHT_SHARE_BY_ROUTE_QUERY, LATE_DELIVERY_CAUSE_QUERY,
                                        great_circle_km)
from orderlens.operators.warehouse import WAREHOUSE_CTES, calendar_from_orders
from orderlens.plans import reports
from orderlens.plans.layout import write_fact_layout
from orderlens.session import build_session, new_run_dir
from orderlens.sources.raw import RawTables
from tests.conftest import duck_for


@pytest.mark.parametrize("report, query", [
    (reports.late_delivery_cause, LATE_DELIVERY_CAUSE_QUERY),
    (reports.freight_share_by_route, FREIGHT_SHARE_BY_ROUTE_QUERY)])
def test_reports_equal_their_sql(spark, small_dir, odd_dir, report, query):
    for folder in (small_dir, odd_dir):
        want = duck_for(folder).execute(f"WITH {WAREHOUSE_CTES} {query}").fetchall()
        key = lambda row: (row[0] is None, row[0] or "", row[1] or "")
        for got, expected in zip(sorted(map(tuple, report(spark, folder).collect()), key=key),
                                 sorted(want, key=key), strict=True):
            assert got == pytest.approx(expected, nan_ok=True)


def test_speed_adds_up_to_the_transit_days(spark, small_dir):
    rows = reports.carrier_speed_by_route(spark, small_dir).collect()
    assert rows and all(r.avg_distance_km >= 0 and r.items > 0 for r in rows)
    for r in rows:
        if r.avg_transit_days:
            assert math.isclose(r.km_per_day, r.avg_distance_km / r.avg_transit_days, rel_tol=1e-9)
    quarter = spark.range(1).select(great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0))).first()[0]
    assert math.isclose(quarter, 6371 * math.pi / 2)


def test_complaint_terms_equal_a_plain_count(spark, odd_dir):
    reviews = {(r.review_id, r.order_id): r for r in RawTables(spark, odd_dir).table("raw_order_reviews").collect()
               if r.review_comment_message is not None and r.review_score is not None}
    bad, good = Counter(), Counter()
    for r in reviews.values():
        words = set(re.findall(r"[^\W\d_]+", r.review_comment_message.lower()))
        (bad if r.review_score <= 2 else good).update(words)
    got = {r.term: (r.negative_reviews, r.other_reviews) for r in reports.complaint_terms(spark, odd_dir).collect()}
    assert got == {word: (bad[word], good[word]) for word in bad | good}


def test_calendar_reaches_every_purchase(spark):
    orders = spark.createDataFrame([(dt.datetime(2018, 12, 30),), (None,), (dt.datetime(2019, 1, 2, 9),)],
                                   "order_purchase_timestamp timestamp_ntz")
    assert [r.date_key for r in calendar_from_orders(orders).orderBy("date").collect()] == \
        [20181230, 20181231, 20190101, 20190102]
    assert calendar_from_orders(orders.limit(0)).count() == 0


def test_an_amount_too_large_is_reported_and_never_lost(spark, small_dir, tmp_path):
    raw = RawTables(spark, small_dir)
    for name in ("raw_orders", "raw_order_items", "raw_customers", "raw_products", "raw_sellers",
                 "raw_geolocation", "raw_category_translation", "raw_order_reviews"):
        raw.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    payments = raw.table("raw_order_payments").limit(5)
    large = payments.limit(1).withColumn("payment_value", F.lit(150_000_000.0))
    payments.union(large).write.parquet(f"{tmp_path}/raw_order_payments.parquet")
    found = {(r.table_name, r.column_name): r.violations
             for r in reports.check_column_types(spark, str(tmp_path)).collect()}
    assert found["dim_payments", "payment_value"] == 1
    with pytest.raises(PySparkException, match="payment_value doesn't fit"):
        reports.clean_order_payments(spark, str(tmp_path)).collect()


def test_fact_by_month_is_read_by_name_after_a_rerun(spark, small_dir):
    fact = reports.fact_order_items(spark, small_dir)
    root = new_run_dir(spark, "layout")
    later = fact.where("order_purchase_timestamp >= '2018-01-01'")
    for part in (fact, later):
        write_fact_layout(spark, part, root)
        assert spark.table("analytics.fact_order_items_by_month").count() == part.count()


def test_described_columns(spark, small_dir):
    names = [(r.table_name, r.column_name) for r in reports.describe_numeric(spark, small_dir).collect()]
    assert len(names) == 15 and ("raw_order_items", "order_item_id") not in names


def test_partitions_are_left_to_the_deployment(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(master=None).conf.get("spark.sql.shuffle.partitions") == before
