"""Load chain: staging, validated warehouse publish, views and fact layout."""

from __future__ import annotations

import shutil
import uuid

from pyspark.sql import functions as F

from orderlens.plans import layout, refresh
from orderlens.plans.star import Star
from orderlens.schemas import STAGING_MANIFEST, WAREHOUSE_TABLES
from orderlens.session import new_run_dir
from orderlens.sources.tables import current_version, read_current
from tests.helpers import assert_same_rows


def test_refresh_publishes_and_rerun_is_stable(spark, small_dir):
    root = new_run_dir(spark, "test-refresh")
    staged = refresh.staging_ingest(spark, small_dir, root).collect()
    assert {r.status for r in staged} == {"loaded"}
    raw_counts = {stg: spark.read.parquet(f"{small_dir}/{raw}.parquet").count()
                  for raw, stg in STAGING_MANIFEST}
    assert {r.staging_table: r.rows for r in staged} == raw_counts

    first = {r.table_name: r for r in refresh.warehouse_refresh(spark, root).collect()}
    assert set(first) == set(WAREHOUSE_TABLES)
    assert {r.status for r in first.values()} == {"published"}
    assert all(r.violations == 0 for r in first.values())
    fact_v1 = current_version(spark, root, "analytics", "fact_order_items")
    snapshot = read_current(spark, root, "analytics", "fact_order_items").collect()

    second = {r.table_name: (r.rows, r.violations, r.status)
              for r in refresh.warehouse_refresh(spark, root).collect()}
    assert second == {k: (r.rows, r.violations, r.status) for k, r in first.items()}
    assert current_version(spark, root, "analytics", "fact_order_items") != fact_v1
    assert_same_rows(read_current(spark, root, "analytics", "fact_order_items").collect(),
                     snapshot, "rerun")

    views = {r.view_name: r.rows for r in refresh.view_publish(spark).collect()}
    star = Star.from_raw(spark, small_dir)
    assert views == {"vw_executive_overview": star.executive.count(),
                     "vw_bottleneck_analysis": star.bottleneck.count(),
                     "vw_customer_sentiment": star.sentiment.count()}
    headline = refresh.dashboard_headline(spark).first()
    revenue = star.executive.agg(F.sum("total_item_value")).first()[0]
    assert headline.total_revenue == revenue


def test_missing_source_is_reported_and_skipped(spark, small_dir, tmp_path):
    source = tmp_path / "raw"
    source.mkdir()
    for raw, _ in STAGING_MANIFEST:
        if raw != "raw_order_payments":
            shutil.copy(f"{small_dir}/{raw}.parquet", source / f"{raw}.parquet")
    root = new_run_dir(spark, "test-missing")
    report = {r.staging_table: (r.status, r.rows)
              for r in refresh.staging_ingest(spark, str(source), root).collect()}
    assert report["stg_order_payments"] == ("missing", 0)
    assert report["stg_orders"][0] == "loaded"


def test_rejected_refresh_keeps_published_tables(spark, small_dir, tmp_path):
    root = new_run_dir(spark, "test-reject")
    refresh.staging_ingest(spark, small_dir, root)
    refresh.warehouse_refresh(spark, root)
    published = {t: current_version(spark, root, "analytics", t) for t in WAREHOUSE_TABLES}

    # Plant a fault: a seller listed with a second city breaks the seller key.
    sellers = read_current(spark, root, "staging", "stg_sellers")
    faulty = sellers.unionByName(sellers.limit(1).withColumn("seller_city", F.lit("elsewhere")))
    from orderlens.sources.tables import publish_version, write_version
    path, _ = write_version(faulty, root, "staging", "stg_sellers", f"zz-{uuid.uuid4().hex}")
    publish_version(spark, root, "staging", "stg_sellers", path)

    report = refresh.warehouse_refresh(spark, root).collect()
    assert {r.status for r in report} == {"rejected"}
    bad = {r.table_name: r.violations for r in report}
    assert bad["dim_sellers"] >= 1
    assert {t: current_version(spark, root, "analytics", t) for t in WAREHOUSE_TABLES} == published


def test_fact_layout_partitions_by_month(spark, small_dir):
    fact = Star.from_raw(spark, small_dir).fact
    root = new_run_dir(spark, "test-layout")
    path = layout.write_fact_layout(spark, fact, root)
    stored = layout.read_fact_layout(spark, path, fact.schema)
    report = layout.partition_report(stored).collect()
    assert sum(r.rows for r in report) == fact.count()
    assert_same_rows(stored.drop("purchase_month").collect(), fact.collect(), "layout")
    month = report[0].purchase_month
    plan = stored.filter(F.col("purchase_month") == month)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_views_follow_a_later_publish(spark, small_dir):
    root = new_run_dir(spark, "test-follow")
    refresh.staging_ingest(spark, small_dir, root)
    refresh.warehouse_refresh(spark, root)
    before = {r.view_name: r.rows for r in refresh.view_publish(spark).collect()}
    fact = read_current(spark, root, "analytics", "fact_order_items")
    kept = fact.filter(F.col("is_late") == 0)
    from orderlens.sources.tables import publish_version, write_version
    path, _ = write_version(kept, root, "analytics", "fact_order_items", f"zz-{uuid.uuid4().hex}")
    publish_version(spark, root, "analytics", "fact_order_items", path)
    after = spark.table("analytics.vw_executive_overview").count()
    late = fact.filter(F.col("is_late") == 1).count()
    assert late > 0 and after == before["vw_executive_overview"] - late


def test_bucketed_layout_joins_without_shuffle(spark, small_dir):
    from orderlens.plans.layout import write_table_layout
    fact = Star.from_raw(spark, small_dir).fact.select("order_id", "seller_id", "price")
    root = new_run_dir(spark, "test-bucket")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS layout_test LOCATION '{root}/db'")
    write_table_layout(fact, f"{root}/left", sort_by=("seller_id",), buckets=4,
                       table="layout_test.left_side")
    write_table_layout(fact, f"{root}/right", sort_by=("seller_id",), buckets=4,
                       table="layout_test.right_side")
    left, right = spark.table("layout_test.left_side"), spark.table("layout_test.right_side")
    assert left.count() == fact.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left.groupBy("seller_id").count().join(
            right.groupBy("seller_id").count().withColumnRenamed("count", "n"), "seller_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
