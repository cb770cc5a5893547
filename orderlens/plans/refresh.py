"""The load chain: raw tables -> staging -> validated warehouse -> published views.

Storage layout under one root folder::

    <root>/staging/<stg_table>/version=<v>/      cleaned copies of the raw tables
    <root>/analytics/<table>/version=<v>/         the seven warehouse tables

Every load writes a new version folder and then marks it published, so a
rerun or a restart after a stop leaves the same current contents, and a
rejected warehouse build never replaces the published tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators import cleaning, constraints, views
from orderlens.operators.warehouse import CALENDAR_END, CALENDAR_START, final_types
from orderlens.plans.star import Star
from orderlens.schemas import (RAW_SCHEMAS, STAGING_MANIFEST, WAREHOUSE_TABLES)
from orderlens.sources.csv import read_csv_typed
from orderlens.sources.raw import raw_path
from orderlens.sources.tables import (ensure_schema, new_version, path_exists, publish_together,
                                      publish_version, read_current, run_concurrently,
                                      write_version)

STAGING = "staging"
ANALYTICS = "analytics"
STAGED_FROM = {stg: raw for raw, stg in STAGING_MANIFEST}


def _stage(spark: SparkSession, sources: list[tuple[str, str]], root: str,
           read: Callable[[SparkSession, str, StructType], DataFrame]) -> DataFrame:
    """Clean each (path, staging table) into a new staging version.

    A missing source is reported as 'missing' and skipped; the others load.
    Rows are counted while they are written, without a second pass.
    """
    ensure_schema(spark, STAGING, f"{root}/{STAGING}")
    version = new_version()

    def load(source: str, stg_table: str):
        if not path_exists(spark, source):
            return None
        if stg_table not in STAGED_FROM:
            raise ValueError(f"{source}: there are no cleaning rules for {stg_table}")
        raw_table = STAGED_FROM[stg_table]
        cleaned = cleaning.clean_table(raw_table, read(spark, source, RAW_SCHEMAS[raw_table]))
        path, rows = write_version(cleaned, root, STAGING, stg_table, version)
        return path, rows, cleaned.schema

    loaded = run_concurrently({stg: (lambda p=path, s=stg: load(p, s)) for path, stg in sources})
    report = []
    for stg_table, found in loaded.items():
        if found is None:
            report.append((stg_table, "missing", 0))
            continue
        path, rows, columns = found
        publish_version(spark, root, STAGING, stg_table, path, columns)
        report.append((stg_table, "loaded", rows))
    return spark.createDataFrame(report, "staging_table string, status string, rows bigint")


def staging_ingest(spark: SparkSession, source_dir: str, root: str,
                   manifest=STAGING_MANIFEST) -> DataFrame:
    """Stage every raw table of the manifest from parquet."""
    return _stage(spark, [(raw_path(source_dir, raw), stg) for raw, stg in manifest], root,
                  lambda session, path, schema: session.read.schema(schema).parquet(path))


def csv_staging_ingest(spark: SparkSession, folder: str, root: str, targets: dict[str, str]) -> DataFrame:
    """Stage the CSV files of a folder; ``targets`` gives the staging table of each file name.

    Columns are bound by the names in the header.  Other files are ignored.
    """
    return _stage(spark, [(f"{folder.rstrip('/')}/{name}", stg) for name, stg in targets.items()], root,
                  read_csv_typed)


def staged_star(spark: SparkSession, root: str, calendar_start: str = CALENDAR_START,
                calendar_end: str = CALENDAR_END) -> Star:
    tables = {STAGED_FROM[stg]: read_current(spark, root, STAGING, stg)
              for _, stg in STAGING_MANIFEST}
    return Star.from_tables(spark, tables, calendar_start=calendar_start,
                            calendar_end=calendar_end)


def validate_warehouse(stored: dict[str, DataFrame], misfits: dict[str, int]) -> dict[str, int]:
    """Violations per warehouse table across the four constraint checks.

    Key and reference checks count their violation rows; the not-null check
    counts null values, and ``misfits`` the values that their column's type
    can't hold.  Foreign-key orphans count against the fact.
    """
    checks = {
        "keys": constraints.check_primary_keys(stored).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("v")),
        "nulls": constraints.check_not_null(stored).groupBy("table_name").agg(
            F.sum("nulls").alias("v")),
        "references": constraints.check_foreign_keys(stored["fact_order_items"], stored).agg(
            F.count(F.lit(1)).alias("v")).select(F.lit("fact_order_items").alias("table_name"),
                                                 "v"),
    }
    # Independent checks run as concurrent jobs; each returns one row per table.
    results = run_concurrently({name: df.collect for name, df in checks.items()})
    out = dict(misfits)
    for row in [row for rows in results.values() for row in rows]:
        out[row["table_name"]] += int(row["v"] or 0)
    return out


def warehouse_refresh(spark: SparkSession, root: str, calendar_start: str = CALENDAR_START,
                      calendar_end: str = CALENDAR_END) -> DataFrame:
    """Build the seven tables from staging, validate them, and publish all or none.

    Each table is written once, as a version that no reader sees yet.  Values
    that the stored types can't hold are counted on the way; the other checks
    read the columns they need from the written copy.  If all pass, one marker
    makes the seven tables current together.
    """
    untyped = staged_star(spark, root, calendar_start, calendar_end).untyped_warehouse_tables()
    version = new_version()

    def write(name: str) -> tuple[str, int, int]:
        seen = Observation()
        counts = constraints.misfits(name, untyped[name])
        observed = untyped[name].observe(seen, *[count.alias(column) for column, count in counts.items()])
        path, rows = write_version(final_types(name, observed), root, ANALYTICS, name, version)
        return path, rows, sum(seen.get.values())

    written = run_concurrently({name: (lambda n=name: write(n)) for name in WAREHOUSE_TABLES})
    stored = {name: spark.read.parquet(path) for name, (path, _, _) in written.items()}
    violations = validate_warehouse(stored, {name: count for name, (_, _, count) in written.items()})
    ok = not any(violations.values())
    if ok:
        publish_together(spark, root, ANALYTICS, version, {name: df.schema for name, df in stored.items()})
    status = "published" if ok else "rejected"
    return spark.createDataFrame(
        [(name, written[name][1], violations[name], status) for name in WAREHOUSE_TABLES],
        "table_name string, rows bigint, violations bigint, status string")


# Serving views in Spark SQL over the catalog tables, so they follow every
# later refresh without being registered again.
VIEW_SQL = views.view_selects(f"{ANALYTICS}.", f"{STAGING}.stg_order_reviews")


def view_publish(spark: SparkSession) -> DataFrame:
    """Register the three views in the analytics schema and count what they serve now."""
    parts = []
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {ANALYTICS}.{name} AS {sql}")
        parts.append(spark.table(f"{ANALYTICS}.{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("view_name"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _sentiment_figures() -> list[Column]:
    """Score gap between late and other items and share of negative scores, from score sums."""
    def mean_score(late: int) -> Column:
        chosen = F.col("is_late") == late
        return F.try_divide(F.sum(F.when(chosen, F.col("score_sum"))).cast("double"),
                            F.sum(F.when(chosen, F.col("scored"))))

    return [(mean_score(1) - mean_score(0)).alias("late_penalty"),
            F.coalesce(F.try_divide(F.sum("negative").cast("double"), F.sum("scored")),
                       F.lit(0.0)).alias("negative_review_rate")]


def dashboard_headline(spark: SparkSession) -> DataFrame:
    """One row of headline figures read from the published views."""
    ex = spark.table(f"{ANALYTICS}.vw_executive_overview").agg(
        F.sum("total_item_value").cast("decimal(20,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("orders"),
        (1.0 - F.avg("is_late")).alias("on_time_rate"))
    bn = spark.table(f"{ANALYTICS}.vw_bottleneck_analysis").agg(
        F.avg("seller_processing_days").alias("avg_processing_days"),
        F.avg("carrier_transit_days").alias("avg_transit_days"))
    # Sentiment figures from per-order review totals: the same values as over
    # the item x review view, without forming the pairs.
    summary = views.sentiment_summary(spark.table(f"{ANALYTICS}.fact_order_items"),
                                      spark.table(f"{STAGING}.stg_order_reviews"),
                                      spark.table(f"{ANALYTICS}.dim_sellers"),
                                      spark.table(f"{ANALYTICS}.dim_products"))
    se = summary.agg(*_sentiment_figures())
    # Three single-row aggregates stacked and folded into one row.
    cols = ex.columns + bn.columns + se.columns
    stacked = None
    for part in (ex, bn, se):
        row = part.select(*[F.col(c) if c in part.columns else F.lit(None).alias(c) for c in cols])
        stacked = row if stacked is None else stacked.unionByName(row, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols]).select(
        F.col("total_revenue").cast("decimal(20,2)"), F.col("orders").cast("bigint"),
        *[F.col(c).cast("double") for c in cols[2:]])


def dashboard_state_selection(spark: SparkSession) -> DataFrame:
    """The figures of all three pages when a seller state is selected, for every state.

    A state selects its orders in the bottleneck view; the other views count
    with all their rows of these orders.  They are summed by order first, so
    that an order is a single row when it meets the states that select it.
    """
    executive, bottleneck, sentiment = (spark.table(f"{ANALYTICS}.{view}") for view in VIEW_SQL)
    chosen = bottleneck.where("seller_state IS NOT NULL")
    selected = chosen.select("seller_state", "order_id").distinct()
    phases = chosen.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg("seller_processing_days").alias("avg_processing_days"),
        F.avg("carrier_transit_days").alias("avg_transit_days"))
    orders = executive.groupBy("order_id").agg(
        F.sum("total_item_value").alias("value"), F.sum("is_late").alias("late"), F.count("is_late").alias("rows"))
    sales = selected.join(orders, "order_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").cast("decimal(20,2)").alias("revenue"),
        (1.0 - F.try_divide(F.sum("late").cast("double"), F.sum("rows"))).alias("on_time_rate"))
    scores = views.sentiment_weights(sentiment).groupBy("order_id", "is_late").agg(
        *[F.sum(name).alias(name) for name in ("scored", "score_sum", "negative")])
    reviews = selected.join(scores, "order_id").groupBy("seller_state").agg(
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scored")).alias("avg_score"), *_sentiment_figures())
    return (phases.join(sales, "seller_state", "left").join(reviews, "seller_state", "left")
            .select("seller_state", "items", "avg_processing_days", "avg_transit_days",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "revenue", "on_time_rate",
                    "avg_score", "late_penalty",
                    F.coalesce("negative_review_rate", F.lit(0.0)).alias("negative_review_rate")))


def publish_dashboard(spark: SparkSession, source_dir: str, root: str) -> None:
    """Stage, build, validate and publish the warehouse, and register the views.

    Raises if the warehouse build is rejected, leaving the published tables as they were.
    """
    staging_ingest(spark, source_dir, root)
    report = warehouse_refresh(spark, root).collect()
    rejected = [r["table_name"] for r in report if r["status"] != "published"]
    if rejected:
        raise RuntimeError(f"warehouse refresh rejected: {rejected}")
    view_publish(spark)


def raw_to_dashboard_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Publish the dashboard from raw tables, then return the headline row."""
    publish_dashboard(spark, source_dir, root)
    return dashboard_headline(spark)


# ---------------------------------------------------------------------------
# DuckDB text of the reports of the load chain, over views named like the raw
# tables: what a clean run must report.

def _staging_report_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{stg}' AS staging_table, 'loaded' AS status, count(*)::BIGINT AS rows "
        f"FROM {raw}" for raw, stg in STAGING_MANIFEST)


def _warehouse_report_sql() -> str:
    from orderlens.operators.constraints import CHECK_CTES
    from orderlens.operators.warehouse import WAREHOUSE_CTES
    sizes = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, {i} AS ord, count(*)::BIGINT AS rows "
                                f"FROM {t}" for i, t in enumerate(WAREHOUSE_TABLES))
    return f"""WITH {WAREHOUSE_CTES}{CHECK_CTES},
sizes AS ({sizes}),
per_table AS (
  SELECT table_name, count(*) AS v FROM pk_violations GROUP BY 1
  UNION ALL SELECT table_name, sum(nulls) FROM null_counts GROUP BY 1
  UNION ALL SELECT table_name, sum(violations) FROM type_violations GROUP BY 1
  UNION ALL SELECT 'fact_order_items', count(*) FROM fk_orphans),
totals AS (SELECT s.table_name, s.ord, s.rows, coalesce(sum(p.v), 0)::BIGINT AS violations
           FROM sizes s LEFT JOIN per_table p ON s.table_name = p.table_name
           GROUP BY s.table_name, s.ord, s.rows)
SELECT table_name, rows, violations,
  CASE WHEN (SELECT sum(violations) FROM totals) = 0 THEN 'published' ELSE 'rejected' END
    AS status
FROM totals ORDER BY ord"""


def _view_counts_sql() -> str:
    from orderlens.operators.views import VIEW_CTES
    return f"WITH {VIEW_CTES}\n" + "\nUNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*)::BIGINT AS rows FROM {v}" for v in VIEW_SQL)


def _headline_sql() -> str:
    from orderlens.operators.views import VIEW_CTES
    return f"""WITH {VIEW_CTES}
SELECT (SELECT CAST(sum(total_item_value) AS DECIMAL(20,2)) FROM vw_executive_overview)
         AS total_revenue,
       (SELECT count(DISTINCT order_id)::BIGINT FROM vw_executive_overview) AS orders,
       (SELECT 1.0 - avg(is_late) FROM vw_executive_overview) AS on_time_rate,
       (SELECT avg(seller_processing_days) FROM vw_bottleneck_analysis) AS avg_processing_days,
       (SELECT avg(carrier_transit_days) FROM vw_bottleneck_analysis) AS avg_transit_days,
       (SELECT avg(review_score) FILTER (WHERE is_late = 1)
               - avg(review_score) FILTER (WHERE is_late = 0) FROM vw_customer_sentiment)
         AS late_penalty,
       (SELECT coalesce(count(*) FILTER (WHERE review_score IN (1, 2))
               / nullif(count(review_score), 0), 0.0) FROM vw_customer_sentiment)
         AS negative_review_rate"""


def _state_selection_sql() -> str:
    from orderlens.operators.views import VIEW_CTES
    return f"""WITH {VIEW_CTES},
selected AS (SELECT DISTINCT seller_state, order_id FROM vw_bottleneck_analysis WHERE seller_state IS NOT NULL),
phases AS (SELECT seller_state, count(*)::BIGINT AS items, avg(seller_processing_days) AS avg_processing_days,
             avg(carrier_transit_days) AS avg_transit_days FROM vw_bottleneck_analysis GROUP BY 1),
sales AS (SELECT s.seller_state, count(DISTINCT order_id)::BIGINT AS orders,
            CAST(sum(total_item_value) AS DECIMAL(20,2)) AS revenue, 1.0 - avg(is_late) AS on_time_rate
          FROM selected s JOIN vw_executive_overview USING (order_id) GROUP BY 1),
reviews AS (SELECT s.seller_state, avg(review_score) AS avg_score,
              avg(review_score) FILTER (WHERE is_late = 1) - avg(review_score) FILTER (WHERE is_late = 0) AS late_penalty,
              count(*) FILTER (WHERE review_score IN (1, 2)) / nullif(count(review_score), 0) AS negative
            FROM selected s JOIN (SELECT * EXCLUDE (seller_state) FROM vw_customer_sentiment) USING (order_id) GROUP BY 1)
SELECT seller_state, items, avg_processing_days, avg_transit_days, coalesce(orders, 0)::BIGINT AS orders, revenue,
  on_time_rate, avg_score, late_penalty, coalesce(negative, 0.0) AS negative_review_rate
FROM phases LEFT JOIN sales USING (seller_state) LEFT JOIN reviews USING (seller_state)
WHERE seller_state IS NOT NULL"""


STAGING_INGEST_SQL = _staging_report_sql()
DASHBOARD_STATE_SELECTION_SQL = _state_selection_sql()
WAREHOUSE_REFRESH_SQL = _warehouse_report_sql()
VIEW_PUBLISH_SQL = _view_counts_sql()
RAW_TO_DASHBOARD_REFRESH_SQL = _headline_sql()
