"""Lazy assembly of the cleaned tables, the star schema and the serving views.

Nothing here triggers a Spark job: every attribute is a logical plan, and a
report that selects three columns from a view prunes everything else down to
the parquet scans.
"""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from orderlens.functions.parse import MONEY
from orderlens.operators import cleaning, views, warehouse
from orderlens.schemas import STAGING_MANIFEST
from orderlens.session import require_utc
from orderlens.sources.raw import RawTables


class Star:
    """Cleaned tables, dimensions, fact and views built from one source of cleaned tables."""

    def __init__(self, spark: SparkSession, cleaned: Callable[[str], DataFrame],
                 calendar_start: str = warehouse.CALENDAR_START,
                 calendar_end: str = warehouse.CALENDAR_END):
        require_utc(spark)
        self.spark = spark
        self._cleaned = cleaned
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, money: DecimalType = MONEY, **kw) -> "Star":
        """Clean the raw tables of a folder on the fly."""
        raw = RawTables(spark, raw_dir)
        return cls(spark, lambda name: cleaning.clean_table(name, raw.table(name), money), **kw)

    @classmethod
    def of(cls, spark: SparkSession, source: str | Star, **kw) -> Star:
        """A star as it is, or one made from the raw tables of a folder."""
        return source if isinstance(source, Star) else cls.from_raw(spark, source, **kw)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame], **kw) -> "Star":
        """Use already cleaned tables keyed by raw table name (e.g. staged copies)."""
        return cls(spark, lambda name: tables[name], **kw)

    # cleaned tables
    @cached_property
    def orders(self) -> DataFrame:
        return self._cleaned("raw_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._cleaned("raw_order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._cleaned("raw_order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._cleaned("raw_order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self._cleaned("raw_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._cleaned("raw_products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._cleaned("raw_sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self._cleaned("raw_geolocation")

    @cached_property
    def translation(self) -> DataFrame:
        return self._cleaned("raw_category_translation")

    # warehouse
    @cached_property
    def dim_customers(self) -> DataFrame:
        return warehouse.dim_customers(self.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return warehouse.dim_products(self.products, self.translation)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return warehouse.dim_sellers(self.sellers)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return warehouse.dim_geography(self.geolocation)

    @cached_property
    def dim_payments(self) -> DataFrame:
        return warehouse.dim_payments(self.payments)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_order_items(self.items, self.orders, self.customers)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "dim_sellers": self.dim_sellers, "dim_geography": self.dim_geography,
                "dim_payments": self.dim_payments, "dim_date": self.dim_date,
                "fact_order_items": self.fact}

    def untyped_warehouse_tables(self) -> dict[str, DataFrame]:
        """The warehouse before decimal typing, for the column-type check."""
        tables = self.warehouse_tables()
        tables["dim_products"] = warehouse.dim_products(self.products, self.translation,
                                                        typed=False)
        tables["dim_payments"] = warehouse.dim_payments(self.payments, typed=False)
        tables["fact_order_items"] = warehouse.fact_order_items(self.items, self.orders,
                                                                self.customers, typed=False)
        return tables

    # views
    @cached_property
    def executive(self) -> DataFrame:
        return views.executive_overview(self.fact, self.dim_date, self.dim_customers)

    @cached_property
    def bottleneck(self) -> DataFrame:
        return views.bottleneck_analysis(self.fact, self.dim_products, self.dim_sellers)

    @cached_property
    def sentiment(self) -> DataFrame:
        return views.customer_sentiment(self.fact, self.reviews, self.dim_sellers,
                                        self.dim_products)

    @cached_property
    def sentiment_summary(self) -> DataFrame:
        """The sentiment view's measures' input without item x review pairs."""
        return views.sentiment_summary(self.fact, self.reviews, self.dim_sellers,
                                       self.dim_products)


class PublishedStar(Star):
    """The published warehouse and its views, read from the catalog instead of being built."""

    def __init__(self, spark: SparkSession):
        staged = dict(STAGING_MANIFEST)
        super().__init__(spark, lambda name: spark.table(f"staging.{staged[name]}"))

    dim_customers, dim_products, dim_sellers, dim_geography, dim_payments, dim_date, fact = (
        property(lambda self, name=name: self.spark.table(f"analytics.{name}"))
        for name in ("dim_customers", "dim_products", "dim_sellers", "dim_geography", "dim_payments", "dim_date",
                     "fact_order_items"))

    executive, bottleneck, sentiment, sentiment_summary = (
        property(lambda self, name=name: self.spark.table(f"analytics.{name}"))
        for name in ("vw_executive_overview", "vw_bottleneck_analysis", "vw_customer_sentiment", "vw_customer_sentiment"))
