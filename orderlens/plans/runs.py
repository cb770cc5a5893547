"""Pipeline jobs run end to end in a fresh folder below the shared root.

Each job takes a session and a folder of raw tables, writes into a new run
folder under ``spark.checkpoint.dir`` and returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import buyers
from orderlens.plans import dashboard, layout, lookups, refresh
from orderlens.plans.star import Star
from orderlens.session import new_run_dir


def staging_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean and stage every raw table; one report row per staging table."""
    return refresh.staging_ingest(spark, raw_dir, new_run_dir(spark, "staging"))


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the raw tables, then build, validate and publish the warehouse."""
    root = new_run_dir(spark, "warehouse")
    refresh.staging_ingest(spark, raw_dir, root)
    return refresh.warehouse_refresh(spark, root)


def view_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage, publish the warehouse, then register the three views and count their rows."""
    root = new_run_dir(spark, "views")
    refresh.staging_ingest(spark, raw_dir, root)
    refresh.warehouse_refresh(spark, root)
    return refresh.view_publish(spark)


def raw_to_dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole chain from raw tables to the headline dashboard row."""
    return refresh.raw_to_dashboard_refresh(spark, raw_dir, new_run_dir(spark, "dashboard"))


def dashboard_state_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard's figures with each seller state selected, from the published views."""
    refresh.publish_dashboard(spark, raw_dir, new_run_dir(spark, "states"))
    return refresh.dashboard_state_selection(spark)


def fact_layout_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the fact partitioned by purchase month and report rows per partition."""
    fact = Star.from_raw(spark, raw_dir).fact
    path = layout.write_fact_layout(spark, fact, new_run_dir(spark, "layout"))
    return layout.partition_report(layout.read_fact_layout(spark, path, fact.schema))


def fact_lookup_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the fact for lookups by product, customer and category, and report the files that these read."""
    star, root = Star.of(spark, raw_dir), new_run_dir(spark, "lookups")
    lookups.store_lookups(spark, root, lookups.with_category(star.fact, star.dim_products))
    return lookups.lookup_report(spark, root)


def buyers_in_any_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store daily summaries of buyers, and estimate from them the buyers between any two months."""
    star, path = Star.of(spark, raw_dir), f"{new_run_dir(spark, 'buyers')}/daily"
    buyers.daily_buyers(star.executive, star.fact).write.parquet(path)
    return buyers.buyers_by_months(spark.read.parquet(path))


def dashboard_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the warehouse and its views, and store the data behind every visual of the dashboard."""
    root = new_run_dir(spark, "visuals")
    refresh.publish_dashboard(spark, raw_dir, root)
    return dashboard.store_measures(spark, root)
