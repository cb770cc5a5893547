"""Cleaning rules that turn each raw table into its staging table.

Every rule is a narrow projection (no shuffle): string columns lose their
surrounding white space, then each table gets its own rules.  Rows are never
dropped or merged, so repeated rows and repeated keys stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from orderlens.functions.parse import (MONEY, amount, number_or_zero, number_or_zero_sql,
                                       parse_timestamp, parse_timestamp_sql, to_money_sql)
from orderlens.functions.text import (category_or_unknown, category_or_unknown_sql, strip_ws,
                                      strip_ws_sql, zip_prefix, zip_prefix_sql)
from orderlens.schemas import PRODUCT_MEASURES, RAW_SCHEMAS

ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date")
REVIEW_TIMESTAMPS = ("review_creation_date", "review_answer_timestamp")
NO_TITLE = "No Title"
NO_MESSAGE = "No Message"


def _project(df: DataFrame, rules: dict[str, Column], table: str | None = None) -> DataFrame:
    """One projection: string columns trimmed, then ``rules`` applied to trimmed input.

    Rules receive the trimmed text, so no column is trimmed twice; building
    the whole table in one ``select`` keeps its plan small.
    """
    schema = RAW_SCHEMAS[table] if table else df.schema
    strings = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    cols = []
    for f in schema.fields:
        if f.name in rules:
            cols.append(rules[f.name].alias(f.name))
        elif f.name in strings:
            cols.append(strip_ws(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _ts(name: str) -> Column:
    return parse_timestamp(strip_ws(name), trimmed=True)


def fill_review_text(reviews: DataFrame) -> DataFrame:
    """A null title becomes 'No Title' and a null message 'No Message'; '' stays ''."""
    return reviews.fillna({"review_comment_title": NO_TITLE,
                           "review_comment_message": NO_MESSAGE})


def clean_orders(raw: DataFrame) -> DataFrame:
    return _project(raw, {c: _ts(c) for c in ORDER_TIMESTAMPS}, "raw_orders")


def clean_order_items(raw: DataFrame, money: DecimalType = MONEY) -> DataFrame:
    return _project(raw, {"shipping_limit_date": _ts("shipping_limit_date"),
                          "price": amount("price", money),
                          "freight_value": amount("freight_value", money)}, "raw_order_items")


def clean_order_payments(raw: DataFrame, money: DecimalType = MONEY) -> DataFrame:
    return _project(raw, {"payment_value": amount("payment_value", money)}, "raw_order_payments")


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    return _project(raw, {
        "review_comment_title": F.coalesce(strip_ws("review_comment_title"), F.lit(NO_TITLE)),
        "review_comment_message": F.coalesce(strip_ws("review_comment_message"),
                                             F.lit(NO_MESSAGE)),
        **{c: _ts(c) for c in REVIEW_TIMESTAMPS}}, "raw_order_reviews")


def clean_customers(raw: DataFrame) -> DataFrame:
    return _project(raw, {"customer_zip_code_prefix": zip_prefix("customer_zip_code_prefix")},
                    "raw_customers")


def clean_products(raw: DataFrame) -> DataFrame:
    return _project(raw, {
        "product_category_name": category_or_unknown(strip_ws("product_category_name")),
        **{c: number_or_zero(strip_ws(c), trimmed=True) for c in PRODUCT_MEASURES}},
        "raw_products")


def clean_sellers(raw: DataFrame) -> DataFrame:
    return _project(raw, {"seller_zip_code_prefix": zip_prefix("seller_zip_code_prefix")},
                    "raw_sellers")


def clean_geolocation(raw: DataFrame) -> DataFrame:
    return _project(raw, {"geolocation_zip_code_prefix":
                          zip_prefix("geolocation_zip_code_prefix")}, "raw_geolocation")


def clean_category_translation(raw: DataFrame) -> DataFrame:
    return _project(raw, {}, "raw_category_translation")


CLEANERS = {
    "raw_orders": clean_orders,
    "raw_order_items": clean_order_items,
    "raw_order_payments": clean_order_payments,
    "raw_order_reviews": clean_order_reviews,
    "raw_customers": clean_customers,
    "raw_products": clean_products,
    "raw_sellers": clean_sellers,
    "raw_geolocation": clean_geolocation,
    "raw_category_translation": clean_category_translation,
}


MONEY_TABLES = ("raw_order_items", "raw_order_payments")


def clean_table(raw_name: str, df: DataFrame, money: DecimalType = MONEY) -> DataFrame:
    """Apply the cleaning rules registered for a raw table.

    An amount that doesn't fit ``money`` stops the job with an error naming its column.
    """
    return CLEANERS[raw_name](df, money) if raw_name in MONEY_TABLES else CLEANERS[raw_name](df)


# ---------------------------------------------------------------------------
# The same rules as DuckDB SQL over views named like the raw tables.  Each
# ``*_SQL`` constant is a complete query; ``CLEAN_CTES`` lets later queries
# start from the cleaned tables.

def _clean_select(table: str, overrides: dict[str, str]) -> str:
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        name = field.name
        if name in overrides:
            cols.append(f"{overrides[name]} AS {name}")
        elif isinstance(field.dataType, StringType):
            cols.append(f"{strip_ws_sql(name)} AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _ts_sql(name: str) -> str:
    return parse_timestamp_sql(name)


CLEAN_SELECTS = {
    "clean_orders": _clean_select("raw_orders", {c: _ts_sql(c) for c in ORDER_TIMESTAMPS}),
    "clean_order_items": _clean_select("raw_order_items", {
        "shipping_limit_date": _ts_sql("shipping_limit_date"),
        "price": to_money_sql("price"), "freight_value": to_money_sql("freight_value")}),
    "clean_order_payments": _clean_select("raw_order_payments",
                                          {"payment_value": to_money_sql("payment_value")}),
    "clean_order_reviews": _clean_select("raw_order_reviews", {
        "review_comment_title": f"coalesce({strip_ws_sql('review_comment_title')}, '{NO_TITLE}')",
        "review_comment_message":
            f"coalesce({strip_ws_sql('review_comment_message')}, '{NO_MESSAGE}')",
        **{c: _ts_sql(c) for c in REVIEW_TIMESTAMPS}}),
    "clean_customers": _clean_select("raw_customers", {
        "customer_zip_code_prefix": zip_prefix_sql("customer_zip_code_prefix")}),
    "clean_products": _clean_select("raw_products", {
        "product_category_name": category_or_unknown_sql(strip_ws_sql("product_category_name")),
        **{c: number_or_zero_sql(c) for c in PRODUCT_MEASURES}}),
    "clean_sellers": _clean_select("raw_sellers", {
        "seller_zip_code_prefix": zip_prefix_sql("seller_zip_code_prefix")}),
    "clean_geolocation": _clean_select("raw_geolocation", {
        "geolocation_zip_code_prefix": zip_prefix_sql("geolocation_zip_code_prefix")}),
    "clean_category_translation": _clean_select("raw_category_translation", {}),
}

CLEAN_CTES = ",\n".join(f"{name} AS ({sql})" for name, sql in CLEAN_SELECTS.items())

CLEAN_ORDERS_SQL = CLEAN_SELECTS["clean_orders"]
CLEAN_ORDER_ITEMS_SQL = CLEAN_SELECTS["clean_order_items"]
CLEAN_ORDER_PAYMENTS_SQL = CLEAN_SELECTS["clean_order_payments"]
CLEAN_ORDER_REVIEWS_SQL = CLEAN_SELECTS["clean_order_reviews"]
CLEAN_CUSTOMERS_SQL = CLEAN_SELECTS["clean_customers"]
CLEAN_PRODUCTS_SQL = CLEAN_SELECTS["clean_products"]
CLEAN_SELLERS_SQL = CLEAN_SELECTS["clean_sellers"]
CLEAN_GEOLOCATION_SQL = CLEAN_SELECTS["clean_geolocation"]
CLEAN_CATEGORY_TRANSLATION_SQL = CLEAN_SELECTS["clean_category_translation"]
