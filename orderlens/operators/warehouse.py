"""Builders of the star schema: six dimensions and the order-item fact.

Shuffles happen only where the grain changes: one aggregation each for the
person, seller and zip dimensions, and the two joins of the fact.  The fact
joins orders to customers first (both at order grain) so the item-grain rows
cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.durations import date_key, date_key_sql
from orderlens.functions.parse import MONEY, to_money, to_money_sql
from orderlens.functions.text import UNKNOWN_CATEGORY
from orderlens.operators.cleaning import ORDER_TIMESTAMPS
from orderlens.operators.delivery import (METRIC_COLUMNS, ORDER_METRICS_CTES,
                                          delivery_metric_columns)

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"


def days_between(bounds: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none if either is null."""
    return bounds.select(F.explode(F.sequence(start, end)).alias("date"))


def date_series(spark: SparkSession, start: str = CALENDAR_START,
                end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    if start > end:
        raise ValueError(f"calendar {start}..{end} is empty")
    return days_between(spark.range(1), F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def dim_date(spark: SparkSession, start: str = CALENDAR_START,
             end: str = CALENDAR_END) -> DataFrame:
    """Calendar dimension; month and weekday names are blank-padded to nine characters."""
    return calendar_attributes(date_series(spark, start, end))


def calendar_from_orders(orders: DataFrame) -> DataFrame:
    """A calendar from the first to the last purchase date; empty without any purchase time."""
    purchased = F.to_date("order_purchase_timestamp")
    bounds = orders.agg(F.min(purchased).alias("first"), F.max(purchased).alias("last"))
    return calendar_attributes(days_between(bounds, F.col("first"), F.col("last")))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_of_week"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("is_weekend"),
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per person; city and state come from the person's smallest customer_id."""
    pick = F.min(F.struct("customer_id", "customer_city", "customer_state")).alias("pick")
    return (customers.groupBy("customer_unique_id").agg(pick)
            .select("customer_unique_id", "pick.customer_city", "pick.customer_state"))


def dim_products(products: DataFrame, translation: DataFrame, typed: bool = True) -> DataFrame:
    """Products with their English category ('unknown' when untranslated), weight and volume."""
    lookup = translation.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, "product_category_name", "left")
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    untyped = joined.select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY))
        .alias("product_category_name_english"),
        F.col("product_weight_g"),
        volume.alias("product_volume_cm3"),
    )
    return final_types("dim_products", untyped) if typed else untyped


# Columns given their stored decimal type only at the end, so the type check
# can still see values that would not fit.
_FINAL_MONEY = {"dim_products": ("product_weight_g", "product_volume_cm3"),
                "fact_order_items": ("total_item_value",)}


def final_types(table: str, df: DataFrame) -> DataFrame:
    """Give a warehouse table built with ``typed=False`` its stored column types."""
    cols = _FINAL_MONEY.get(table, ())
    if not cols:
        return df
    return df.withColumns({c: to_money(c) for c in cols})


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct (seller_id, city, state) combinations."""
    return sellers.select("seller_id", "seller_city", "seller_state").distinct()


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: mean coordinates and the greatest state and city, each on its own."""
    # The greatest text needs a sort, so rows are first summed by hashing to
    # one for each spelling of a place.
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    places = (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                                  F.col("geolocation_state").alias("state"),
                                  F.col("geolocation_city").alias("city"))
              .agg(F.sum(lat).alias("lat"), F.count(lat).alias("lats"),
                   F.sum(lng).alias("lng"), F.count(lng).alias("lngs")))
    return places.groupBy("zip_code_prefix").agg(
        F.try_divide(F.sum("lat"), F.sum("lats")).alias("latitude"),
        F.try_divide(F.sum("lng"), F.sum("lngs")).alias("longitude"),
        F.max("state").alias("state"), F.max("city").alias("city"))


def dim_payments(payments: DataFrame, typed: bool = True) -> DataFrame:
    """Typed projection of the staged payments; nothing aggregated."""
    return payments.select("order_id", F.col("payment_sequential").cast("int"), "payment_type",
                           F.col("payment_installments").cast("int"),
                           F.col("payment_value").cast(MONEY) if typed else F.col("payment_value"))


FACT_COLUMNS = ("order_id", "order_item_id", "customer_unique_id", "product_id", "seller_id",
                "customer_zip_code_prefix", "purchase_date_key", "order_status",
                "clean_order_status", *ORDER_TIMESTAMPS, "shipping_limit_date", "price",
                "freight_value", "total_item_value", "seller_processing_days",
                "carrier_transit_days", "actual_delivery_days", "delivery_variance_days",
                "is_late")


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                     typed: bool = True) -> DataFrame:
    """Items joined to their order and the order's customer, with money and delivery metrics.

    Inner joins: orphan items and orders without items drop out; repeated
    keys multiply.  Metrics are computed at order grain before the item join.
    """
    metrics = delivery_metric_columns()
    order_side = (orders.select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
                                *[metrics[c].alias(c) for c in METRIC_COLUMNS])
                  .join(customers.select("customer_id", "customer_unique_id",
                                         "customer_zip_code_prefix"), "customer_id"))
    joined = items.join(order_side, "order_id")
    derived = {"purchase_date_key": date_key(F.col("order_purchase_timestamp")),
               "total_item_value": F.col("price") + F.col("freight_value")}
    untyped = joined.select(*[derived[c].alias(c) if c in derived else F.col(c)
                              for c in FACT_COLUMNS])
    return final_types("fact_order_items", untyped) if typed else untyped


# ---------------------------------------------------------------------------
# DuckDB text of the same builders, on top of the cleaning CTEs.

def _dim_date_sql(start: str = CALENDAR_START, end: str = CALENDAR_END) -> str:
    return f"""SELECT {date_key_sql('d')} AS date_key, d AS date, year(d)::INTEGER AS year,
  'Q' || quarter(d)::VARCHAR AS quarter, rpad(strftime(d, '%B'), 9, ' ') AS month_name,
  month(d)::INTEGER AS month_number, rpad(strftime(d, '%A'), 9, ' ') AS day_of_week,
  CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT CAST(s AS DATE) AS d
      FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(s))"""


_FACT_SQL = f"""SELECT i.order_id, i.order_item_id, c.customer_unique_id, i.product_id, i.seller_id,
  c.customer_zip_code_prefix, {date_key_sql('o.order_purchase_timestamp')} AS purchase_date_key,
  o.order_status, o.clean_order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date, i.shipping_limit_date, i.price, i.freight_value,
  CAST(i.price + i.freight_value AS DECIMAL(10,2)) AS total_item_value,
  o.seller_processing_days, o.carrier_transit_days, o.actual_delivery_days,
  o.delivery_variance_days, o.is_late
FROM clean_order_items i
JOIN order_metrics o ON i.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id"""

WAREHOUSE_SELECTS = {
    "dim_customers": """SELECT customer_unique_id, customer_city, customer_state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                               ORDER BY customer_id, customer_city, customer_state) AS rn
  FROM clean_customers) WHERE rn = 1""",
    "dim_products": f"""SELECT p.product_id,
  coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
  {to_money_sql('p.product_weight_g')} AS product_weight_g,
  {to_money_sql('p.product_length_cm * p.product_height_cm * p.product_width_cm')}
    AS product_volume_cm3
FROM clean_products p LEFT JOIN clean_category_translation t
  ON p.product_category_name = t.product_category_name""",
    "dim_sellers": "SELECT DISTINCT seller_id, seller_city, seller_state FROM clean_sellers",
    "dim_geography": """SELECT geolocation_zip_code_prefix AS zip_code_prefix,
  avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude,
  max(geolocation_state) AS state, max(geolocation_city) AS city
FROM clean_geolocation GROUP BY geolocation_zip_code_prefix""",
    "dim_payments": """SELECT order_id, payment_sequential, payment_type, payment_installments,
  payment_value FROM clean_order_payments""",
    "dim_date": _dim_date_sql(),
    "fact_order_items": _FACT_SQL,
}

WAREHOUSE_CTES = ORDER_METRICS_CTES + "".join(
    f",\n{name} AS ({sql})" for name, sql in WAREHOUSE_SELECTS.items())

DIM_CUSTOMERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_products"
DIM_SELLERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_sellers"
DIM_GEOGRAPHY_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_geography"
DIM_PAYMENTS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_payments"
DIM_DATE_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_date"
FACT_ORDER_ITEMS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_order_items"
