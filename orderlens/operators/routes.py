"""Reports on what slows and what costs shipments: sellers, carriers and routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quantiles import exact_quantiles

EARTH_RADIUS_KM = 6371.0
ROUTE = ("seller_state", "customer_state")


def late_delivery_cause(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Late items of each seller: handed over after the shipping limit, in time, or unknown.

    Items are counted for each seller before the seller's states are looked up,
    so a seller with many items is no large group in the join.
    """
    handed, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    late = F.col("is_late") == 1
    counts = {"items": F.lit(True), "late_items": late, "late_by_seller": late & (handed > limit),
              "late_by_carrier": late & (handed <= limit),
              "late_unknown": late & (handed.isNull() | limit.isNull())}
    per_seller = fact.groupBy("seller_id").agg(*[F.count_if(when).alias(name) for name, when in counts.items()])
    return (per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
            .groupBy("seller_id", "seller_state").agg(*[F.sum(name).alias(name) for name in counts]))


def freight_share_by_route(fact: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a share of price plus freight for each route, and the quartiles of the items' shares."""
    items = (fact.join(sellers.select("seller_id", "seller_state"), "seller_id")
             .join(customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
             .select(*ROUTE, F.to_json(F.struct(*ROUTE)).alias("route"), "freight_value", "total_item_value"))
    freight, value = F.col("freight_value"), F.col("total_item_value")
    totals = items.groupBy("route", *ROUTE).agg(
        F.count(F.lit(1)).alias("items"), F.sum(freight).cast("decimal(20,2)").alias("freight"),
        F.sum(value).cast("decimal(20,2)").alias("item_value"))
    shares = items.where(value != 0).select("route", (freight.cast("double") / value.cast("double")).alias("share"))
    quartiles = exact_quantiles(shares, ["route"], "share", (0.25, 0.5, 0.75))
    return totals.join(quartiles, "route", "left").select(
        *ROUTE, "items", "freight", "item_value",
        F.try_divide(F.col("freight").cast("double"), F.col("item_value").cast("double")).alias("freight_share"),
        *[F.col(p).alias(f"share_{p}") for p in ("p25", "p50", "p75")])


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance of two points on a sphere, from the haversine of the angle between them."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def carrier_speed_by_route(fact: DataFrame, sellers: DataFrame, customers: DataFrame,
                           geography: DataFrame) -> DataFrame:
    """Mean distance, transit days and kilometres a day of each route's items.

    Items between the same zips of the same states are summed first, so each
    distance is computed once.
    """
    ends = (fact.where("carrier_transit_days IS NOT NULL")
            .join(sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from_zip")),
                  "seller_id")
            .join(customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
            .groupBy(*ROUTE, "from_zip", F.col("customer_zip_code_prefix").alias("to_zip"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("carrier_transit_days").alias("days")))
    places = geography.select("zip_code_prefix", "latitude", "longitude")
    known = (ends.join(places.toDF("from_zip", "lat1", "lng1"), "from_zip")
             .join(places.toDF("to_zip", "lat2", "lng2"), "to_zip"))
    km = F.col("n") * great_circle_km(F.col("lat1"), F.col("lng1"), F.col("lat2"), F.col("lng2"))
    return known.groupBy(*ROUTE).agg(
        F.sum("n").alias("items"), (F.sum(km) / F.sum("n")).alias("avg_distance_km"),
        (F.sum("days") / F.sum("n")).alias("avg_transit_days"),
        F.try_divide(F.sum(km), F.sum("days").cast("double")).alias("km_per_day"))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """For each word of the review messages, the negative and other reviews that use it, and its lift.

    The lift is the negative share of the word's reviews against that of all
    reviews with a message.  Only the two totals are read before the result.
    """
    scored = (reviews.where("review_comment_message IS NOT NULL AND review_score IS NOT NULL")
              .dropDuplicates(["review_id", "order_id"])
              .select("review_comment_message", (F.col("review_score") <= 2).alias("negative")))
    total = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if("negative").alias("negative")).first()
    words = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"([\p{L}\p{M}]+)"), 1)
    counted = (scored.select(F.explode(F.array_distinct(words)).alias("term"), "negative")
               .groupBy("term").agg(F.count_if("negative").alias("negative_reviews"),
                                    F.count_if(~F.col("negative")).alias("other_reviews")))
    share = F.col("negative_reviews") / (F.col("negative_reviews") + F.col("other_reviews"))
    overall = total["negative"] / total["n"] if total["negative"] else None
    return counted.withColumn("lift", (share / F.lit(overall)).cast("double"))


# DuckDB text of the same reports, over the warehouse's common table expressions.
LATE_DELIVERY_CAUSE_QUERY = """SELECT f.seller_id, s.seller_state, count(*)::BIGINT AS items,
  count(*) FILTER (WHERE is_late = 1)::BIGINT AS late_items,
  count(*) FILTER (WHERE is_late = 1 AND order_delivered_carrier_date > shipping_limit_date)::BIGINT AS late_by_seller,
  count(*) FILTER (WHERE is_late = 1 AND order_delivered_carrier_date <= shipping_limit_date)::BIGINT AS late_by_carrier,
  count(*) FILTER (WHERE is_late = 1 AND (order_delivered_carrier_date IS NULL OR shipping_limit_date IS NULL))::BIGINT
    AS late_unknown
FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id GROUP BY 1, 2"""

FREIGHT_SHARE_BY_ROUTE_QUERY = """SELECT seller_state, customer_state, count(*)::BIGINT AS items,
  sum(freight_value)::DECIMAL(20,2) AS freight, sum(total_item_value)::DECIMAL(20,2) AS item_value,
  sum(freight_value)::DOUBLE / nullif(sum(total_item_value), 0)::DOUBLE AS freight_share,
  quantile_cont(freight_value::DOUBLE / nullif(total_item_value, 0)::DOUBLE, 0.25) AS share_p25,
  quantile_cont(freight_value::DOUBLE / nullif(total_item_value, 0)::DOUBLE, 0.5) AS share_p50,
  quantile_cont(freight_value::DOUBLE / nullif(total_item_value, 0)::DOUBLE, 0.75) AS share_p75
FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id
JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id GROUP BY 1, 2"""
