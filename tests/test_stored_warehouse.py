"""Publishing together, CSV staging, the incremental fact and the forecast of late orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import buyers
from orderlens.operators.forecast import late_delivery_forecast
from orderlens.plans import dashboard, lookups, refresh, reports
from orderlens.plans.incremental import (delivered_ids, month_folders, monthly_summary, read_fact, update_fact,
                                         update_summary)
from orderlens.plans.star import Star
from orderlens.schemas import STAGING_MANIFEST, WAREHOUSE_TABLES
from orderlens.session import new_run_dir
from orderlens.sources import tables
from orderlens.sources.csv import write_csv
from orderlens.sources.raw import read_raw
from orderlens.sources.tables import current_version, read_current
from tests.helpers import assert_same_rows

CUTOFF = dt.datetime(2018, 7, 1)


def test_a_stop_between_catalog_entries_leaves_one_version(spark, small_dir, monkeypatch):
    root = new_run_dir(spark, "stop")
    refresh.staging_ingest(spark, small_dir, root)
    refresh.warehouse_refresh(spark, root)
    before = current_version(spark, root, "analytics", "dim_date")

    register, calls = tables.register_table, []

    def stop_at_the_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        register(*args)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "register_table", stop_at_the_third)
        with pytest.raises(InterruptedError):
            refresh.warehouse_refresh(spark, root)
    versions = {current_version(spark, root, "analytics", name).rsplit("/", 1)[1] for name in WAREHOUSE_TABLES}
    assert len(versions) == 1 and before.rsplit("/", 1)[1] not in versions

    refresh.warehouse_refresh(spark, root)
    for name in WAREHOUSE_TABLES:
        assert current_version(spark, root, "analytics", name) in spark.table(f"analytics.{name}").inputFiles()[0]


def test_csv_files_are_staged_under_any_name(spark, odd_dir):
    run = new_run_dir(spark, "csv")
    targets = {f"{number}.csv": staged for number, (_, staged) in enumerate(STAGING_MANIFEST)}
    for (raw, _), name in zip(STAGING_MANIFEST, targets):
        table = read_raw(spark, odd_dir, raw)
        write_csv(table.select(*reversed(table.columns)), f"{run}/landing/{name}")
    report = refresh.csv_staging_ingest(spark, f"{run}/landing", run, targets | {"none.csv": "stg_none"}).collect()
    assert [r.staging_table for r in report if r.status == "missing"] == ["stg_none"]
    refresh.staging_ingest(spark, odd_dir, f"{run}/parquet")
    for raw, staged in STAGING_MANIFEST:
        if raw != "raw_products":  # their null tokens are text in parquet
            assert_same_rows(read_current(spark, run, "staging", staged).collect(),
                             read_current(spark, f"{run}/parquet", "staging", staged).collect(), staged)
    with pytest.raises(ValueError, match="no cleaning rules"):
        refresh.csv_staging_ingest(spark, f"{run}/landing", run, {"0.csv": "stg_none"})


def test_a_large_csv_file_is_staged_by_many_tasks(spark, odd_dir, monkeypatch):
    run = new_run_dir(spark, "csv-large")
    write_csv(spark.read.parquet(f"{odd_dir}/raw_order_reviews.parquet").coalesce(1), f"{run}/landing/reviews.csv")
    monkeypatch.setattr("orderlens.sources.csv.BLOCK_BYTES", 20_000)
    staged = "stg_order_reviews"
    refresh.csv_staging_ingest(spark, f"{run}/landing", run, {"reviews.csv": staged})
    refresh.staging_ingest(spark, odd_dir, f"{run}/parquet", [("raw_order_reviews", staged)])
    found = read_current(spark, run, "staging", staged)
    assert len(found.inputFiles()) > 1
    assert_same_rows(found.collect(), read_current(spark, f"{run}/parquet", "staging", staged).collect(), staged)


def test_updating_the_fact_writes_changed_months_only(spark, small_dir):
    fact = Star.from_raw(spark, small_dir).fact
    root = new_run_dir(spark, "incremental")
    old = fact.where(F.col("order_purchase_timestamp") < F.lit(CUTOFF))
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    known_then = old.withColumn("order_status", F.when(month == "2018-06", "shipped").otherwise(F.col("order_status")))
    first = update_fact(spark, root, known_then).collect()
    assert sum(r.inserted for r in first) == old.count() and not any(r.updated + r.unchanged for r in first)
    folders = month_folders(spark, root)

    june = old.where(month == "2018-06")
    second = {r.purchase_month: r for r in update_fact(spark, root, june.union(fact.subtract(old))).collect()}
    assert second["2018-06"].updated == june.where("order_status <> 'shipped'").count() > 0
    assert second["2018-05"].unchanged == old.where(month == "2018-05").count()
    later = month_folders(spark, root)
    assert {m for m in folders if folders[m] != later[m]} == {"2018-06"}
    assert_same_rows(read_fact(spark, later, fact).collect(), fact.collect(), "fact")

    again = update_fact(spark, root, fact).collect()
    assert not any(r.inserted or r.updated for r in again) and month_folders(spark, root) == later


def test_few_delivered_orders_leave_other_rows_in_place(spark, small_dir):
    fact = Star.from_raw(spark, small_dir).fact
    root = new_run_dir(spark, "few")
    update_fact(spark, root, fact)
    few = fact.where("order_id < '04'")
    assert 0 < few.count() < 0.05 * fact.count()
    stored = read_fact(spark, month_folders(spark, root), fact)
    for how in ("left_semi", "left_anti"):
        plan = stored.join(delivered_ids(few), "order_id", how)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_summary_equals_a_rebuild_after_each_delivery(spark, small_dir):
    star, root = Star.from_raw(spark, small_dir), new_run_dir(spark, "summary")
    executive = star.executive.checkpoint()

    def rebuilt(rows):
        return rows.groupBy(F.trunc("date", "month").alias("month"), "customer_state").agg(
            F.count("*"), F.count_distinct("order_id"), F.sum("total_item_value"), F.count_if(F.expr("is_late = 1")),
            F.count("actual_delivery_days"), F.avg("actual_delivery_days")).collect()

    early = executive.where("date < '2017-06-01'")
    assert update_summary(spark, root, early.select("order_id"), early) == early.select("order_id").distinct().count()
    assert_same_rows(monthly_summary(spark, root).collect(), rebuilt(early), "first")
    # Some orders are late after all, some move to another state, some lose their items, and some are new.
    moved = executive.where("date < '2017-09-01'").withColumn(
        "customer_state", F.when(F.col("order_id") < "3", "XX").otherwise(F.col("customer_state"))).withColumn(
        "is_late", F.when(F.col("order_id") > "c", 1).otherwise(F.col("is_late"))).where("order_id NOT LIKE '5%'")
    named = executive.where("date < '2017-09-01'").select("order_id")
    changed = update_summary(spark, root, named, moved)
    assert 0 < changed < named.distinct().count()
    assert_same_rows(monthly_summary(spark, root).collect(), rebuilt(moved), "second")
    assert update_summary(spark, root, named, moved) == 0
    few = executive.where("order_id LIKE '5%' AND date < '2017-09-01'")
    update_summary(spark, root, few.select("order_id"), few)
    assert_same_rows(monthly_summary(spark, root).collect(), rebuilt(moved.union(few)), "third")


def test_lookups_read_few_files(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_ROWS", 1_000)
    star, root = Star.from_raw(spark, medium_dir), new_run_dir(spark, "lookups")
    rows = lookups.with_category(star.fact, star.dim_products).checkpoint()
    for _ in range(2):  # the second run replaces the first
        lookups.store_lookups(spark, root, rows)
    report = {r.lookup_column: r for r in lookups.lookup_report(spark, root).collect()}
    for column in lookups.LOOKUP_COLUMNS:
        values = [r[0] for r in rows.where(F.col(column).isNotNull()).select(column).distinct().collect()]
        spans = tables.read_current(spark, root, "analytics", lookups.FILES).collect()
        served = [sum(s[f"least_{column}"] <= v <= s[f"most_{column}"] for s in spans if s[f"least_{column}"]) for v in values]
        found = report[column]
        assert (found.distinct_values, found.rows, found.files) == (len(values), rows.count(), len(spans))
        assert len(spans) >= 64 and abs(found.avg_files - sum(served) / len(values)) < 1e-9 < found.avg_files <= len(spans) / 2
        for value in [*values[:2], "none"]:
            assert_same_rows(lookups.look_up(spark, root, column, value).collect(), rows.where(F.col(column) == value).collect())


def test_daily_summaries_count_buyers_of_any_days(spark, medium_dir):
    star = Star.from_raw(spark, medium_dir)
    daily = buyers.daily_buyers(star.executive, star.fact).checkpoint()
    people = star.fact.select("order_id", "customer_unique_id").distinct()
    rows = star.executive.join(people, "order_id").select("date", "customer_state", "order_id", "customer_unique_id").collect()
    first, last = dt.date(2017, 3, 9), dt.date(2018, 2, 20)
    for found in buyers.period_buyers(daily, str(first), str(last)).collect():
        of = [r for r in rows if first <= r.date <= last and r.customer_state == found.customer_state]
        for got, want in ((found.buyers, {r.customer_unique_id for r in of}), (found.orders, {r.order_id for r in of})):
            assert abs(got - len(want)) <= 0.02 * len(want)
    pairs = {tuple(r[:3]): r.buyers for r in buyers.buyers_by_months(daily).collect()}
    month = dt.date(2017, 5, 1)
    want = {r.customer_state for r in rows if r.date.replace(day=1) == month}
    assert {state for a, b, state in pairs if a == b == month} == want


def test_large_sketches_stay_within_two_percent(spark):
    days = spark.range(600_000).select(F.expr("date_add(DATE'2018-01-01', int(id % 50))").alias("date"), F.lit("S").alias("customer_state"),
                                       F.col("id").cast("string").alias("order_id"))
    fact = days.select("order_id", (F.col("order_id").cast("long") % 250_000).cast("string").alias("customer_unique_id"))
    for row in buyers.buyers_by_months(buyers.daily_buyers(days, fact)).where("from_month < to_month").collect():
        assert abs(row.buyers - 250_000) < 5_000 and abs(row.orders - 600_000) < 12_000


def test_dashboard_tables_equal_their_reports(spark, small_dir, monkeypatch):
    root = new_run_dir(spark, "visuals")
    refresh.publish_dashboard(spark, small_dir, root)
    report = dashboard.store_measures(spark, root).collect()
    assert len(report) == 14
    for row in report:
        stored = read_current(spark, root, "dashboard", row.table_name).collect()
        assert row.rows == len(stored)
        assert_same_rows(stored, getattr(reports, row.table_name)(spark, small_dir).collect(), row.table_name)

    def fail(spark, source):
        raise ValueError("no such measure")

    before = current_version(spark, root, "dashboard", "total_revenue")
    monkeypatch.setattr(dashboard, "PAGES", {1: (reports.total_revenue, fail)})
    with pytest.raises(ValueError, match="no such measure"):
        dashboard.store_measures(spark, root)
    assert current_version(spark, root, "dashboard", "total_revenue") == before


def test_forecast_ranks_late_orders_first(spark, medium_dir):
    scores = {r.order_id: r.late_probability for r in reports.late_delivery_forecast(spark, medium_dir).collect()}
    metrics = reports.order_delivery_metrics(spark, medium_dir).collect()
    pairs = [(scores[r.order_id], r.is_late) for r in metrics if r.order_id in scores]
    late, other = [[s for s, y in pairs if y == label] for label in (1, 0)]
    assert len(late) >= 20
    wins = sum((a > b) + (a == b) / 2 for a in late for b in other)
    assert wins / len(late) / len(other) > 0.7
    share = len(late) / len(pairs)
    assert sum((s - y) ** 2 for s, y in pairs) < sum((share - y) ** 2 for _, y in pairs)


def test_forecast_knows_nothing_after_the_purchase(spark, small_dir, odd_dir):
    star = Star.from_raw(spark, small_dir)
    rest = (star.items, star.customers, star.products, star.sellers)
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    blind = star.orders.withColumns({c: F.when(F.col(c) < F.lit(CUTOFF), F.col(c)) for c in later})
    assert_same_rows(late_delivery_forecast(star.orders, *rest, CUTOFF).collect(),
                     late_delivery_forecast(blind, *rest, CUTOFF).collect())
    assert late_delivery_forecast(star.orders.limit(0), *rest, CUTOFF).count() == 0
    odd = Star.from_raw(spark, odd_dir)
    found = reports.late_delivery_forecast(spark, odd_dir).collect()
    assert len(found) == odd.orders.where(F.col("order_purchase_timestamp") >= F.lit(CUTOFF)).count()
    assert all(0 <= r.late_probability <= 1 for r in found)
