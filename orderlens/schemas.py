"""Declared schemas of the raw tables and the specification of the warehouse.

Raw tables arrive typed the way a loose CSV landing gets them: ids, zips,
timestamps and product measures are text.  Columns are always bound by name.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", S),
        ("product_description_lenght", S), ("product_photos_qty", S),
        ("product_weight_g", S), ("product_length_cm", S), ("product_height_cm", S),
        ("product_width_cm", S)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "raw_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The seven product measures as the source spells them ("lenght" included).
PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)
# The four physical measures profiled for outliers.
PHYSICAL_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm")

# Raw table -> staging table, in load order.
STAGING_MANIFEST: tuple[tuple[str, str], ...] = (
    ("raw_orders", "stg_orders"),
    ("raw_order_items", "stg_order_items"),
    ("raw_order_payments", "stg_order_payments"),
    ("raw_order_reviews", "stg_order_reviews"),
    ("raw_customers", "stg_customers"),
    ("raw_products", "stg_products"),
    ("raw_sellers", "stg_sellers"),
    ("raw_geolocation", "stg_geolocation"),
    ("raw_category_translation", "stg_category_translation"),
)

# Warehouse tables in publish order (dimensions before the fact).
WAREHOUSE_TABLES = ("dim_customers", "dim_products", "dim_sellers", "dim_geography",
                    "dim_payments", "dim_date", "fact_order_items")

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_unique_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_geography": ("zip_code_prefix",),
    "dim_payments": ("order_id", "payment_sequential"),
    "dim_date": ("date_key",),
    "fact_order_items": ("order_id", "order_item_id"),
}

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_payments": ("order_id", "payment_sequential"),
    "dim_date": ("date_key", "date", "year", "quarter", "month_name", "month_number",
                 "day_of_week", "is_weekend"),
    "fact_order_items": ("order_id", "order_item_id", "customer_unique_id", "product_id",
                         "seller_id", "customer_zip_code_prefix", "purchase_date_key",
                         "order_status", "clean_order_status", "price", "freight_value",
                         "total_item_value", "is_late"),
}

# Declared maximum string lengths (characters) of the warehouse tables.
STRING_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "dim_customers": (("customer_unique_id", 50), ("customer_city", 50), ("customer_state", 10)),
    "dim_products": (("product_id", 50), ("product_category_name_english", 50)),
    "dim_sellers": (("seller_id", 50), ("seller_city", 50), ("seller_state", 50)),
    "dim_geography": (("zip_code_prefix", 10), ("state", 10), ("city", 50)),
    "dim_payments": (("order_id", 50), ("payment_type", 50)),
    "dim_date": (("quarter", 10), ("month_name", 20), ("day_of_week", 20)),
    "fact_order_items": (("order_id", 50), ("customer_unique_id", 50), ("product_id", 50),
                         ("seller_id", 50), ("customer_zip_code_prefix", 10),
                         ("order_status", 30), ("clean_order_status", 40)),
}

# Columns stored as decimal(10,2): money, weight and volume.
DECIMAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_products": ("product_weight_g", "product_volume_cm3"),
    "dim_payments": ("payment_value",),
    "fact_order_items": ("price", "freight_value", "total_item_value"),
}

# Fact references: (name, fact column, dimension, dimension column).
FOREIGN_KEYS = (
    ("customer", "customer_unique_id", "dim_customers", "customer_unique_id"),
    ("product", "product_id", "dim_products", "product_id"),
    ("seller", "seller_id", "dim_sellers", "seller_id"),
    ("date", "purchase_date_key", "dim_date", "date_key"),
)
