"""The data behind every visual of the three dashboard pages, stored from one refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.plans import reports
from orderlens.plans.star import PublishedStar
from orderlens.sources.tables import new_version, publish_together, read_current, run_concurrently, write_version

SCHEMA = "dashboard"

PAGES = {
    1: (reports.total_revenue, reports.monthly_order_volume, reports.on_time_delivery_rate, reports.kpi_daily_trend,
        reports.sparkline_svg_by_state, reports.executive_kpi_cards),
    2: (reports.phase_targets, reports.phase_durations_by_seller_state, reports.waterfall_cumulative,
        reports.volume_vs_delivery),
    3: (reports.negative_review_rate, reports.late_review_penalty, reports.review_by_delivery_variance,
        reports.seller_risk_matrix),
}


def store_measures(spark: SparkSession, root: str) -> DataFrame:
    """Store every measure of the published views as a table of its own: (page, table_name, rows).

    The tables become current together once all are written; if one fails, the
    former ones stay.
    """
    version, published = new_version(), PublishedStar(spark)
    measures = {report.__name__: (page, report) for page, several in PAGES.items() for report in several}

    def write(name: str) -> StructType:
        found = measures[name][1](spark, published)
        write_version(found, root, SCHEMA, name, version)
        return found.schema

    written = run_concurrently({name: (lambda n=name: write(n)) for name in measures})
    publish_together(spark, root, SCHEMA, version, written)
    return spark.createDataFrame([(page, name, read_current(spark, root, SCHEMA, name).count())
                                  for name, (page, _) in measures.items()], "page int, table_name string, rows long")
