"""Invariants of the star schema that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import measures
from orderlens.plans import reports
from orderlens.plans.star import Star
from tests.helpers import assert_same_rows


def test_fact_rows_equal_matched_items(spark, odd_dir):
    star = Star.from_raw(spark, odd_dir)
    matched = (star.items.join(star.orders.select("order_id", "customer_id"), "order_id")
               .join(star.customers.select("customer_id"), "customer_id"))
    assert star.fact.count() == matched.count()


def test_revenue_agrees_between_fact_and_executive_view(spark, small_dir):
    star = Star.from_raw(spark, small_dir)
    in_calendar = star.fact.filter(F.col("purchase_date_key").between(20160101, 20181231))
    people = star.dim_customers.select("customer_unique_id")
    expected = in_calendar.join(people, "customer_unique_id").agg(F.sum("total_item_value")).first()[0]
    assert star.executive.agg(F.sum("total_item_value")).first()[0] == expected


def test_sentiment_rows_are_items_times_reviews(spark, odd_dir):
    star = Star.from_raw(spark, odd_dir)
    items = star.bottleneck.groupBy("order_id").count().withColumnRenamed("count", "i")
    reviews = star.reviews.groupBy("order_id").count().withColumnRenamed("count", "r")
    expected = items.join(reviews, "order_id").agg(F.sum(F.col("i") * F.col("r"))).first()[0]
    assert star.sentiment.count() == expected


def test_repartitioning_changes_no_result(spark, small_dir):
    star = Star.from_raw(spark, small_dir)
    base = measures.state_monthly_revenue(star.executive).collect()
    shuffled = measures.state_monthly_revenue(star.executive.repartition(7, "order_id"))
    assert_same_rows(shuffled.collect(), base, "repartition")


def test_reports_use_no_python_udfs(spark, small_dir):
    for name in ("state_monthly_revenue", "seller_risk_matrix", "describe_numeric",
                 "sparkline_svg_by_state", "bottleneck_review_impact", "eda_quality_audit"):
        plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution() \
            .executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, small_dir):
    df = reports.state_monthly_revenue(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in plan
    assert "review" not in plan


def test_sentiment_measures_equal_on_pairs_and_summary(spark, odd_dir):
    star = Star.from_raw(spark, odd_dir)
    for measure in (measures.negative_review_rate, measures.late_review_penalty,
                    measures.review_by_delivery_variance, measures.seller_sentiment):
        assert_same_rows(measure(star.sentiment_summary).collect(),
                         measure(star.sentiment).collect(), measure.__name__)
