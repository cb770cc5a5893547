"""Reports without reference SQL, checked by round trips and brute-force equivalents."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from orderlens.operators import cleaning, measures
from orderlens.plans import refresh, reports
from orderlens.plans.star import Star
from orderlens.schemas import STAGING_MANIFEST
from orderlens.session import new_run_dir
from orderlens.sources import csv
from orderlens.sources.raw import read_raw
from orderlens.sources.tables import read_current
from tests.helpers import assert_same_rows


def test_inferred_csv_read_types_and_rows(spark, odd_dir):
    products = read_raw(spark, odd_dir, "raw_products")
    run = new_run_dir(spark, "test-infer")
    csv.write_csv(products, f"{run}/export")
    back = csv.read_csv_inferred(spark, f"{run}/export")
    assert back.columns == products.columns
    assert back.count() == products.count()
    types = dict((f.name, f.dataType) for f in back.schema.fields)
    assert isinstance(types["product_id"], StringType)
    numeric = (IntegerType, LongType, DoubleType)
    for c in ("product_weight_g", "product_length_cm"):
        texts = [r[0] for r in products.select(F.trim(c)).collect() if r[0] is not None]
        all_numbers = all(t.replace(".", "", 1).isdigit() for t in texts)
        assert isinstance(types[c], numeric) == all_numbers


def test_staged_tables_equal_cleaned_tables(spark, odd_dir):
    root = new_run_dir(spark, "test-staged")
    refresh.staging_ingest(spark, odd_dir, root)
    for raw, stg in STAGING_MANIFEST:
        staged = read_current(spark, root, "staging", stg)
        expected = cleaning.clean_table(raw, read_raw(spark, odd_dir, raw))
        assert staged.columns == expected.columns
        assert_same_rows(staged.collect(), expected.collect(), stg)


def test_svg_sparklines_carry_points_and_last_point(spark, small_dir):
    svg = {r.customer_state: r for r in reports.sparkline_svg_by_state(spark, small_dir).collect()}
    points = {r.customer_state: r.points for r in reports.sparkline_points(spark, small_dir).collect()}
    last = {r.customer_state: (r.x, r.y)
            for r in reports.sparkline_last_point(spark, small_dir).collect()}
    assert set(svg) == set(points) == set(last)
    for state, row in svg.items():
        assert row.points == points[state] and (row.last_x, row.last_y) == last[state]
        assert row.svg.startswith("data:image/svg+xml;utf8,<svg") and "#" not in row.svg
        assert f"points='{points[state]}'" in row.svg
        assert f"cx='{last[state][0]}' cy='{50 - last[state][1]}'" in row.svg


def test_dashboard_headline_matches_reports(spark, small_dir):
    root = new_run_dir(spark, "test-headline")
    row = refresh.raw_to_dashboard_refresh(spark, small_dir, root).first()
    star = Star.from_raw(spark, small_dir)
    ex = star.executive.agg(F.sum("total_item_value").alias("r"),
                            F.count_distinct("order_id").alias("o"),
                            F.avg("is_late").alias("l")).first()
    assert (row.total_revenue, row.orders) == (ex.r, ex.o)
    assert abs(row.on_time_rate - (1 - ex.l)) < 1e-12
    phases = {r.phase: r.days for r in measures.phase_targets(star.bottleneck).collect()}
    assert abs(row.avg_processing_days - phases["seller_processing"]) < 1e-12
    assert abs(row.avg_transit_days - phases["carrier_transit"]) < 1e-12
    overall = star.sentiment.withColumn("all", F.lit(1))
    penalty = measures.late_review_penalty(overall, by=("all",)).first().penalty
    rate = measures.negative_review_rate(overall, by=("all",)).first().rate
    assert abs(row.late_penalty - penalty) < 1e-12 and abs(row.negative_review_rate - rate) < 1e-12
