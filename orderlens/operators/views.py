"""The three serving views over the star schema, and cross-view filtering.

All joins are left to adaptive execution, which broadcasts a side only after
measuring it and splits skewed keys (one seller or product may hold a large
share of the items).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.warehouse import WAREHOUSE_CTES

EXECUTIVE_COLUMNS = ("order_id", "clean_order_status", "purchase_date_key", "date", "year",
                     "quarter", "month_name", "customer_state", "customer_city", "price",
                     "freight_value", "total_item_value", "actual_delivery_days", "is_late")
BOTTLENECK_COLUMNS = ("order_id", "order_item_id", "product_category_name_english",
                      "product_weight_g", "product_volume_cm3", "seller_state",
                      "seller_processing_days", "carrier_transit_days", "actual_delivery_days",
                      "delivery_variance_days", "is_late")
SENTIMENT_COLUMNS = ("order_id", "clean_order_status", "actual_delivery_days",
                     "delivery_variance_days", "is_late", "seller_id", "seller_state",
                     "product_category_name_english", "review_score", "total_item_value")


def executive_overview(fact: DataFrame, calendar: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with its calendar attributes and the buyer's city and state."""
    dates = calendar.select("date_key", "date", "year", "quarter", "month_name")
    people = customers.select("customer_unique_id", "customer_city", "customer_state")
    return (fact.join(dates, fact["purchase_date_key"] == dates["date_key"])
            .join(people, "customer_unique_id")
            .select(*EXECUTIVE_COLUMNS))


def bottleneck_analysis(fact: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each fact row with product category, weight, volume and seller state."""
    return (fact.join(products.select("product_id", "product_category_name_english",
                                      "product_weight_g", "product_volume_cm3"), "product_id")
            .join(sellers.select("seller_id", "seller_state"), "seller_id")
            .select(*BOTTLENECK_COLUMNS))


def customer_sentiment(fact: DataFrame, reviews: DataFrame, sellers: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Each fact row paired with every review of its order, plus seller state and category.

    Nothing is de-duplicated: an order's review is repeated once per item, so
    this view must never feed revenue sums.
    """
    return (fact.select("order_id", "clean_order_status", "actual_delivery_days",
                        "delivery_variance_days", "is_late", "seller_id", "product_id",
                        "total_item_value")
            .join(reviews.select("order_id", "review_score"), "order_id")
            .join(sellers.select("seller_id", "seller_state"), "seller_id")
            .join(products.select("product_id", "product_category_name_english"), "product_id")
            .select(*SENTIMENT_COLUMNS))


SUMMARY_COLUMNS = ("order_id", "clean_order_status", "actual_delivery_days",
                   "delivery_variance_days", "is_late", "seller_id", "seller_state",
                   "product_category_name_english", "pair_rows", "scored", "score_sum",
                   "negative")


def _review_totals(score) -> list:
    return [F.count(F.lit(1)).cast("long").alias("pair_rows"),
            F.count(score).cast("long").alias("scored"),
            F.sum(score).cast("long").alias("score_sum"),
            F.count_if(score.isin(1, 2)).cast("long").alias("negative")]


def sentiment_summary(fact: DataFrame, reviews: DataFrame, sellers: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The sentiment view in weighted form, without pairing items with reviews.

    Reviews are first reduced to one row per order (review rows, scored
    rows, score sum, negative scores); each fact row of a reviewed order
    then carries its order's totals.  Every sentiment measure is a weighted
    sum over item x review pairs, so it comes out the same as over the pair
    view, while an order with many items and many reviews is never expanded
    into all of its pairs.
    """
    per_order = reviews.groupBy("order_id").agg(*_review_totals(F.col("review_score")))
    return (fact.select("order_id", "clean_order_status", "actual_delivery_days",
                        "delivery_variance_days", "is_late", "seller_id", "product_id")
            .join(per_order, "order_id")
            .join(sellers.select("seller_id", "seller_state"), "seller_id")
            .join(products.select("product_id", "product_category_name_english"), "product_id")
            .select(*SUMMARY_COLUMNS))


def sentiment_weights(view: DataFrame) -> DataFrame:
    """Pair-view rows (possibly filtered) in the weighted form of ``sentiment_summary``."""
    if "pair_rows" in view.columns:
        return view
    score = F.col("review_score")
    return view.select(
        *[c for c in view.columns if c != "review_score"],
        F.lit(1).cast("long").alias("pair_rows"),
        F.when(score.isNotNull(), 1).otherwise(0).cast("long").alias("scored"),
        F.coalesce(score, F.lit(0)).cast("long").alias("score_sum"),
        F.when(score.isin(1, 2), 1).otherwise(0).cast("long").alias("negative"))


def cross_view_filter(source: DataFrame, predicate: Column, target: DataFrame,
                      on: str = "order_id") -> DataFrame:
    """Rows of ``target`` whose key occurs in a ``source`` row passing ``predicate``.

    A left-semi join keeps each target row once, however many source rows match.
    """
    keys = source.filter(predicate).select(on)
    return target.join(keys, on, "left_semi")


def view_selects(warehouse: str = "", reviews: str = "clean_order_reviews") -> dict[str, str]:
    """SQL of the three views; ``warehouse`` goes before the name of each warehouse table."""
    fact, products, sellers = (f"{warehouse}{name}" for name in ("fact_order_items", "dim_products", "dim_sellers"))
    return {
        "vw_executive_overview": f"""SELECT {', '.join(EXECUTIVE_COLUMNS)}
FROM {fact} JOIN {warehouse}dim_date ON purchase_date_key = date_key
JOIN {warehouse}dim_customers USING (customer_unique_id)""",
        "vw_bottleneck_analysis": f"""SELECT {', '.join(BOTTLENECK_COLUMNS)}
FROM {fact} JOIN {products} USING (product_id) JOIN {sellers} USING (seller_id)""",
        "vw_customer_sentiment": f"""SELECT {', '.join(SENTIMENT_COLUMNS)}
FROM {fact} JOIN {reviews} USING (order_id) JOIN {sellers} USING (seller_id)
JOIN {products} USING (product_id)""",
    }


VIEW_SELECTS = view_selects()
VIEW_CTES = WAREHOUSE_CTES + "".join(f",\n{name} AS ({sql})" for name, sql in VIEW_SELECTS.items())

VW_EXECUTIVE_OVERVIEW_SQL = f"WITH {VIEW_CTES}\nSELECT * FROM vw_executive_overview"
VW_BOTTLENECK_ANALYSIS_SQL = f"WITH {VIEW_CTES}\nSELECT * FROM vw_bottleneck_analysis"
VW_CUSTOMER_SENTIMENT_SQL = f"WITH {VIEW_CTES}\nSELECT * FROM vw_customer_sentiment"
CROSS_VIEW_FILTER_SQL = f"""WITH {VIEW_CTES}
SELECT * FROM vw_customer_sentiment
WHERE order_id IN (SELECT order_id FROM vw_bottleneck_analysis WHERE carrier_transit_days > 7)"""
