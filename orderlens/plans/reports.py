"""Report jobs: each takes a session and a folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the raw
tables with declared schemas, clean them on the fly and build only the part
of the star schema a report needs; Catalyst prunes the rest.  Reports on the
executive view also take ``calendar_start`` and ``calendar_end``, the days
that their calendar covers.  Reports on the star schema take a ``Star`` in
place of the folder, such as the published warehouse (``PublishedStar``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parse import WIDE_MONEY
from orderlens.operators import (addresses, anomalies, cleaning, constraints, delivery, effects, forecast,
                                 measures, places, profiling, routes, sparkline, views, warehouse)
from orderlens.plans.star import Star
from orderlens.schemas import RAW_TABLES
from orderlens.sources.raw import RawTables

# -- cleaned staging tables ---------------------------------------------------


def _cleaned(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return cleaning.clean_table(table, RawTables(spark, raw_dir).table(table))


def clean_orders(spark, raw_dir):
    """Raw orders with trimmed text and parsed milestone timestamps."""
    return _cleaned(spark, raw_dir, "raw_orders")


def clean_order_items(spark, raw_dir):
    """Raw items with a parsed limit date and two-decimal money."""
    return _cleaned(spark, raw_dir, "raw_order_items")


def clean_order_payments(spark, raw_dir):
    """Raw payments with trimmed text and two-decimal values."""
    return _cleaned(spark, raw_dir, "raw_order_payments")


def clean_order_reviews(spark, raw_dir):
    """Raw reviews with placeholders for missing comments and parsed dates."""
    return _cleaned(spark, raw_dir, "raw_order_reviews")


def clean_customers(spark, raw_dir):
    """Raw customers with trimmed text and five-character zip prefixes."""
    return _cleaned(spark, raw_dir, "raw_customers")


def clean_products(spark, raw_dir):
    """Raw products with 'unknown' categories and numeric measures (0 when unreadable)."""
    return _cleaned(spark, raw_dir, "raw_products")


def clean_sellers(spark, raw_dir):
    """Raw sellers with trimmed text and five-character zip prefixes."""
    return _cleaned(spark, raw_dir, "raw_sellers")


def clean_geolocation(spark, raw_dir):
    """Raw geocodes with trimmed text and five-character zip prefixes."""
    return _cleaned(spark, raw_dir, "raw_geolocation")


def clean_category_translation(spark, raw_dir):
    """The category translation lookup with trimmed text."""
    return _cleaned(spark, raw_dir, "raw_category_translation")


# -- order grain ----------------------------------------------------------------

def order_delivery_metrics(spark, raw_dir):
    """Per order: anomaly label, phase durations, variance and late flag."""
    return delivery.order_delivery_metrics(Star.of(spark, raw_dir).orders)


def status_anomaly_counts(spark, raw_dir):
    """Orders delivered without a time and orders canceled yet delivered."""
    return delivery.status_anomaly_counts(order_delivery_metrics(spark, raw_dir))


# -- warehouse and views --------------------------------------------------------

def dim_customers(spark, raw_dir):
    """The person dimension: one city and state per customer_unique_id."""
    return Star.of(spark, raw_dir).dim_customers


def dim_products(spark, raw_dir):
    """The product dimension: English category, weight and volume."""
    return Star.of(spark, raw_dir).dim_products


def dim_sellers(spark, raw_dir):
    """The seller dimension: distinct id, city and state combinations."""
    return Star.of(spark, raw_dir).dim_sellers


def dim_geography(spark, raw_dir):
    """The zip dimension: mean coordinates and greatest state and city."""
    return Star.of(spark, raw_dir).dim_geography


def dim_payments(spark, raw_dir):
    """The payment dimension: a typed projection of the payments."""
    return Star.of(spark, raw_dir).dim_payments


def dim_date(spark, raw_dir):
    """The calendar dimension for the configured date range."""
    return Star.of(spark, raw_dir).dim_date


def fact_order_items(spark, raw_dir):
    """The order-item fact with money and delivery metrics."""
    return Star.of(spark, raw_dir).fact


def vw_executive_overview(spark, raw_dir, **calendar):
    """Fact rows with calendar attributes and the buyer's city and state."""
    return Star.of(spark, raw_dir, **calendar).executive


def vw_bottleneck_analysis(spark, raw_dir):
    """Fact rows with category, weight, volume and seller state."""
    return Star.of(spark, raw_dir).bottleneck


def vw_customer_sentiment(spark, raw_dir):
    """Fact rows paired with every review of their order."""
    return Star.of(spark, raw_dir).sentiment


def cross_view_filter(spark, raw_dir, min_transit_days: int = 7):
    """Sentiment rows of orders with a bottleneck row whose transit exceeds the threshold."""
    star = Star.of(spark, raw_dir)
    slow = F.col("carrier_transit_days") > min_transit_days
    return views.cross_view_filter(star.bottleneck, slow, star.sentiment)


# -- executive measures ---------------------------------------------------------

def state_monthly_revenue(spark, raw_dir, **calendar):
    """Revenue, orders, items and on-time rate per customer state and month."""
    return measures.state_monthly_revenue(Star.of(spark, raw_dir, **calendar).executive)


def total_revenue(spark, raw_dir, **calendar):
    """Revenue and items per year and quarter, plus the overall total."""
    return measures.total_revenue(Star.of(spark, raw_dir, **calendar).executive)


def monthly_order_volume(spark, raw_dir, **calendar):
    """Distinct orders per calendar month."""
    return measures.monthly_order_volume(Star.of(spark, raw_dir, **calendar).executive)


def approx_monthly_order_volume(spark, raw_dir, **calendar):
    """Distinct orders per month and state from a sketch (within a few percent)."""
    return measures.approx_monthly_order_volume(Star.of(spark, raw_dir, **calendar).executive)


def on_time_delivery_rate(spark, raw_dir, **calendar):
    """On-time share per customer state over all rows and delivered rows."""
    return measures.on_time_delivery_rate(Star.of(spark, raw_dir, **calendar).executive)


def executive_kpi_cards(spark, raw_dir, **calendar):
    """Per year: revenue, orders, on-time rate, delivery days and buyer states."""
    return measures.executive_kpi_cards(Star.of(spark, raw_dir, **calendar).executive)


def kpi_daily_trend(spark, raw_dir, **calendar):
    """Daily revenue per state with the lowest and highest day of the state."""
    return sparkline.kpi_daily_trend(Star.of(spark, raw_dir, **calendar).executive)


def sparkline_coordinates(spark, raw_dir):
    """Each state's daily revenue scaled into a 150 x 50 box."""
    return sparkline.sparkline_coordinates(kpi_daily_trend(spark, raw_dir))


def sparkline_last_point(spark, raw_dir):
    """The sparkline point of each state's latest day."""
    return sparkline.sparkline_last_point(sparkline_coordinates(spark, raw_dir))


def sparkline_points(spark, raw_dir):
    """Each state's polyline points in date order."""
    return sparkline.sparkline_points(sparkline_coordinates(spark, raw_dir))


def sparkline_svg_by_state(spark, raw_dir):
    """One SVG sparkline image address per customer state."""
    coords = sparkline_coordinates(spark, raw_dir)
    return sparkline.sparkline_svg(sparkline.sparkline_points(coords),
                                   sparkline.sparkline_last_point(coords))


def sparkline_sampled(spark, raw_dir):
    """Sparkline coordinates of at most 150 days for each state, which keep the shape of a long series."""
    return sparkline.sparkline_coordinates(sparkline.sampled_trend(kpi_daily_trend(spark, raw_dir)))


# -- fulfilment measures --------------------------------------------------------

def phase_durations_by_seller_state(spark, raw_dir):
    """Mean processing and transit days per seller state."""
    return measures.phase_durations(Star.of(spark, raw_dir).bottleneck)


def phase_targets(spark, raw_dir):
    """Mean processing and transit days against their 3- and 7-day targets."""
    return measures.phase_targets(Star.of(spark, raw_dir).bottleneck)


def waterfall_days(spark, raw_dir):
    """Per category, the days of waterfall steps 1 (processing) and 2 (transit)."""
    return measures.waterfall_days(Star.of(spark, raw_dir).bottleneck)


def waterfall_cumulative(spark, raw_dir):
    """Per category, where each waterfall bar starts and ends."""
    return measures.waterfall_cumulative(waterfall_days(spark, raw_dir))


def volume_vs_delivery(spark, raw_dir):
    """Per category, mean volume, weight and delivery days and their correlation."""
    return measures.volume_vs_delivery(Star.of(spark, raw_dir).bottleneck)


def category_monthly_trend(spark, raw_dir):
    """Items, revenue, late rate and delivery days per category and month."""
    star = Star.of(spark, raw_dir)
    return measures.category_monthly_trend(star.fact, star.dim_products)


def seller_scorecard_monthly(spark, raw_dir):
    """Items, orders, revenue, processing days and late rate per seller and month."""
    return measures.seller_scorecard_monthly(Star.of(spark, raw_dir).fact)


def payment_mix_by_month(spark, raw_dir):
    """Payments, orders, value and instalments per payment type and month."""
    star = Star.of(spark, raw_dir)
    return measures.payment_mix_by_month(star.dim_payments, star.orders)


def route_risk(spark, raw_dir):
    """Items, transit days, late rate and review score per seller -> customer state."""
    star = Star.of(spark, raw_dir)
    return measures.route_risk(star.fact, star.dim_sellers, star.dim_customers, star.reviews)


def delivery_estimate_accuracy(spark, raw_dir):
    """Items per month and seller state by how far delivery missed the estimate."""
    star = Star.of(spark, raw_dir)
    return measures.delivery_estimate_accuracy(star.fact, star.dim_sellers)


def review_response_time(spark, raw_dir):
    """Per review month, mean and median hours from creation to answer."""
    return measures.review_response_time(Star.of(spark, raw_dir).reviews)


def payment_item_mismatch(spark, raw_dir):
    """Orders whose payments and items (price plus freight) differ by more than a cent."""
    star = Star.of(spark, raw_dir)
    return measures.payment_item_mismatch(star.items, star.payments)


def zip_geography_orphans(spark, raw_dir):
    """Customer and seller zip prefixes without a geocode."""
    star = Star.of(spark, raw_dir)
    return measures.zip_geography_orphans(star.customers, star.sellers, star.dim_geography)


# -- sentiment measures ---------------------------------------------------------

def negative_review_rate(spark, raw_dir):
    """Share of 1- and 2-star scores per seller state."""
    return measures.negative_review_rate(Star.of(spark, raw_dir).sentiment_summary)


def late_review_penalty(spark, raw_dir):
    """Per category, mean score of late rows minus that of other rows."""
    return measures.late_review_penalty(Star.of(spark, raw_dir).sentiment_summary)


def review_by_delivery_variance(spark, raw_dir):
    """Rows and mean score per delivery variance day."""
    return measures.review_by_delivery_variance(Star.of(spark, raw_dir).sentiment_summary)


def seller_risk_matrix(spark, raw_dir, min_orders: int = 1):
    """Sellers ranked by mean review score, worst first, with late and negative rates."""
    return measures.seller_risk_matrix(Star.of(spark, raw_dir).sentiment_summary,
                                       min_orders)


def bottleneck_review_impact(spark, raw_dir):
    """Correlation and slope of score against each fulfilment driver."""
    star = Star.of(spark, raw_dir)
    return measures.bottleneck_review_impact(star.fact, star.reviews, star.dim_products)


def review_fanout_audit(spark, raw_dir):
    """Orders with several reviews: items, reviews and sentiment rows."""
    star = Star.of(spark, raw_dir)
    return measures.review_fanout_audit(star.fact, star.reviews, star.sentiment_summary)


# -- integrity checks -----------------------------------------------------------

def check_primary_keys(spark, raw_dir):
    """Repeated or null key values of the seven warehouse tables."""
    return constraints.check_primary_keys(Star.of(spark, raw_dir).warehouse_tables())


def check_not_null(spark, raw_dir):
    """Null counts of the required warehouse columns."""
    return constraints.check_not_null(Star.of(spark, raw_dir).warehouse_tables())


def check_column_types(spark, raw_dir):
    """Values over the declared lengths or outside decimal(10,2)."""
    return constraints.check_column_types(
        Star.of(spark, raw_dir, money=WIDE_MONEY).untyped_warehouse_tables())


def check_foreign_keys(spark, raw_dir):
    """Fact key values without a row in their dimension."""
    tables = Star.of(spark, raw_dir).warehouse_tables()
    return constraints.check_foreign_keys(tables["fact_order_items"], tables)


# -- raw-table profiling --------------------------------------------------------

def _raw(spark, raw_dir) -> dict[str, DataFrame]:
    raw = RawTables(spark, raw_dir)
    return {name: raw.table(name) for name in RAW_TABLES}


def preview_rows(spark, raw_dir, n: int = 5):
    """The first ``n`` raw orders by order id, untouched."""
    return profiling.preview_rows(RawTables(spark, raw_dir).orders, "order_id", n)


def schema_profile(spark, raw_dir):
    """Type, non-null count and row count of every raw column."""
    return profiling.schema_profile(_raw(spark, raw_dir))


def null_profile(spark, raw_dir):
    """Missing values and missing rate of every raw column."""
    return profiling.null_profile(_raw(spark, raw_dir))


def describe_numeric(spark, raw_dir, exact: bool = True):
    """Count, mean, deviation, min, quartiles and max of every numeric raw column."""
    raw = RawTables(spark, raw_dir)
    tables = {name: raw.table(name) for name in profiling.NUMERIC_COLUMNS}
    return profiling.describe_numeric(spark, tables, profiling.NUMERIC_COLUMNS, exact)


def approx_describe_numeric(spark, raw_dir):
    """Summary statistics of numeric raw columns with sketched quartiles."""
    return describe_numeric(spark, raw_dir, exact=False)


def duplicate_key_count(spark, raw_dir):
    """Rows beyond the first per expected key of the raw entity tables."""
    raw = RawTables(spark, raw_dir)
    return profiling.duplicate_key_count({
        "raw_customers": (raw.customers, "customer_id"), "raw_orders": (raw.orders, "order_id"),
        "raw_products": (raw.products, "product_id"), "raw_sellers": (raw.sellers, "seller_id"),
        "raw_order_reviews": (raw.order_reviews, "review_id")})


def duplicate_row_count(spark, raw_dir):
    """Exact repeated rows in every raw table."""
    return profiling.duplicate_row_count(_raw(spark, raw_dir))


def value_counts(spark, raw_dir):
    """Frequency and rank of each order status and product category."""
    raw = RawTables(spark, raw_dir)
    from orderlens.functions.text import strip_ws
    return profiling.value_counts(
        {"order_status": strip_ws("order_status"),
         "product_category_name": strip_ws("product_category_name")},
        {"order_status": raw.orders, "product_category_name": raw.products})


def daily_order_volume(spark, raw_dir):
    """Orders per purchase date."""
    return profiling.daily_order_volume(Star.of(spark, raw_dir).orders)


def order_date_gaps(spark, raw_dir):
    """Days without orders between the first and last purchase."""
    return profiling.date_gaps(Star.of(spark, raw_dir).orders)


def status_null_crosstab(spark, raw_dir):
    """Order status against missing carrier and delivery timestamps."""
    return profiling.status_null_crosstab(Star.of(spark, raw_dir).orders)


def review_chronology_violations(spark, raw_dir):
    """Reviews answered before they were created."""
    reviews = Star.of(spark, raw_dir).reviews
    return profiling.chronology_violations(reviews, "review_creation_date",
                                           "review_answer_timestamp").select(
        "review_id", "order_id", "review_creation_date", "review_answer_timestamp")


def products_missing_weight(spark, raw_dir):
    """Products whose raw weight is missing."""
    products = RawTables(spark, raw_dir).products
    return profiling.rows_missing_value(products, "product_weight_g").select(
        "product_id", "product_category_name")


def iqr_bounds(spark, raw_dir):
    """Exact quartiles and outlier fences of the product measures."""
    return profiling.iqr_bounds(spark, RawTables(spark, raw_dir).products)


def approx_iqr_bounds(spark, raw_dir):
    """Sketched quartiles and outlier fences of the product measures."""
    return profiling.iqr_bounds(spark, RawTables(spark, raw_dir).products, exact=False)


def iqr_outliers(spark, raw_dir):
    """Product measure values strictly outside their fences."""
    return profiling.iqr_outliers(spark, RawTables(spark, raw_dir).products)


def short_zip_audit(spark, raw_dir):
    """Zip prefixes that lost leading zeros, per table."""
    raw = RawTables(spark, raw_dir)
    return profiling.short_zip_audit({
        "raw_customers": (raw.customers, "customer_zip_code_prefix"),
        "raw_sellers": (raw.sellers, "seller_zip_code_prefix"),
        "raw_geolocation": (raw.geolocation, "geolocation_zip_code_prefix")})


def eda_quality_audit(spark, raw_dir):
    """The fixed list of data-quality findings behind the cleaning rules."""
    return profiling.quality_audit(_raw(spark, raw_dir))


# -- routes, causes and complaints ----------------------------------------------

def calendar_from_orders(spark, raw_dir):
    """A calendar from the first to the last purchase, however long."""
    return warehouse.calendar_from_orders(Star.of(spark, raw_dir).orders)


def late_delivery_cause(spark, raw_dir):
    """Late items per seller by who was late: the seller or the carrier."""
    star = Star.of(spark, raw_dir)
    return routes.late_delivery_cause(star.fact, star.dim_sellers)


def freight_share_by_route(spark, raw_dir):
    """Freight as a share of item value per route from seller state to customer state."""
    star = Star.of(spark, raw_dir)
    return routes.freight_share_by_route(star.fact, star.dim_sellers, star.dim_customers)


def carrier_speed_by_route(spark, raw_dir):
    """Distance, transit days and speed per route from seller state to customer state."""
    star = Star.of(spark, raw_dir)
    return routes.carrier_speed_by_route(star.fact, star.sellers, star.dim_customers, star.dim_geography)


def complaint_terms(spark, raw_dir):
    """Words of review messages with how much they lean towards negative reviews."""
    return routes.complaint_terms(RawTables(spark, raw_dir).table("raw_order_reviews"))


# -- people and forecasts ---------------------------------------------------------

def customer_address_history(spark, raw_dir):
    """Each person's stays at one zip prefix, with the time and orders of each."""
    star = Star.of(spark, raw_dir)
    return addresses.customer_address_history(star.orders, star.customers)


def late_delivery_forecast(spark, raw_dir, cutoff=dt.datetime(2018, 7, 1)):
    """Chance of a late delivery for each order from ``cutoff`` on, learnt from the earlier ones."""
    star = Star.of(spark, raw_dir)
    return forecast.late_delivery_forecast(star.orders, star.items, star.customers, star.products, star.sellers, cutoff)


# -- places, buyers and what lateness costs ---------------------------------------

def zip_position_fill(spark, raw_dir):
    """A position for every customer and seller zip prefix, from the nearest known one where it has none."""
    star = Star.of(spark, raw_dir)
    return places.zip_position_fill(star.customers, star.sellers, star.dim_geography)


def city_name_unify(spark, raw_dir):
    """One name for the different spellings of a city within its state."""
    star = Star.of(spark, raw_dir)
    return places.city_name_unify(star.customers, star.sellers, star.geolocation)


def order_level_shifts(spark, raw_dir):
    """Weeks in which a state's order volume moved to a lasting new level."""
    star = Star.of(spark, raw_dir)
    return anomalies.order_level_shifts(star.orders, star.customers)


def odd_product_measures(spark, raw_dir):
    """How badly the weight and sizes of each product fit together."""
    return anomalies.odd_product_measures(Star.of(spark, raw_dir).products)


def late_penalty_interval(spark, raw_dir):
    """The late-delivery penalty of each product category with its 95% interval."""
    return effects.late_penalty_interval(Star.of(spark, raw_dir).sentiment_summary)


def review_score_drivers(spark, raw_dir):
    """Stars that lateness, processing, transit, weight and volume each cost when the others stay the same."""
    star = Star.of(spark, raw_dir)
    return effects.review_score_drivers(star.fact, star.reviews, star.dim_products)


def retention_after_late_delivery(spark, raw_dir):
    """Whether buyers return after a late first order, by the month of its delivery."""
    return effects.retention_after_late_delivery(Star.of(spark, raw_dir).fact)


def fulfilment_backlog(spark, raw_dir):
    """Orders that wait at the seller, are with the carrier or are overdue, per day and seller state."""
    star = Star.of(spark, raw_dir)
    return effects.fulfilment_backlog(star.orders, star.items, star.dim_sellers)
