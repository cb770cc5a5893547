"""Physical layout of the fact table for lookups by month, seller, product and customer.

The table is partitioned on disk by purchase month, so a filter on a month
reads only that folder.  Rows are range-partitioned on (month, seller,
product, customer) before writing: a busy month is spread over several
writers instead of one, and each file holds a sorted, narrow key range, so
parquet min/max statistics skip most files for a seller or product lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources.tables import (ensure_schema, new_version, publish_version,
                                      register_partitioned)

LAYOUT_KEYS = ("purchase_month", "seller_id", "product_id", "customer_unique_id")
MAX_RECORDS_PER_FILE = 5_000_000


def with_purchase_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("purchase_month",
                           F.date_format("order_purchase_timestamp", "yyyy-MM"))


def write_table_layout(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                       sort_by: tuple[str, ...] = (), buckets: int | None = None,
                       table: str | None = None) -> None:
    """Write ``df`` to the new folder ``path`` laid out for lookups.

    Rows are range-partitioned on the partition and sort keys, so each
    writer holds a narrow, sorted key range and a large partition value is
    spread over several writers.  With ``buckets`` the table is also
    bucketed on the sort keys and registered as ``table`` (Spark stores
    bucketing only in the catalog), so joins on those keys skip a shuffle.
    """
    keys = [*partition_by, *sort_by]
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = (laid.write.mode("errorifexists")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        if not table:
            raise ValueError("a bucketed layout needs a catalog table name")
        writer.bucketBy(buckets, *sort_by).sortBy(*sort_by).format("parquet") \
            .option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def write_buckets(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in ``buckets`` files by a hash of ``key``, so that joins on it needn't shuffle these rows again.

    Spark knows a table's buckets from the catalog only, where it is ``table``.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def write_fact_layout(spark: SparkSession, fact: DataFrame, root: str,
                      table: str = "fact_order_items_by_month") -> str:
    """Write a new version of the laid-out fact and publish it; returns its path."""
    path = f"{root}/analytics/{table}/version={new_version()}"
    write_table_layout(with_purchase_month(fact), path, partition_by=LAYOUT_KEYS[:1],
                       sort_by=LAYOUT_KEYS[1:])
    ensure_schema(spark, "analytics", f"{root}/analytics")
    publish_version(spark, root, "analytics", table, path)
    register_partitioned(spark, "analytics", table, path)
    return path


def read_fact_layout(spark: SparkSession, path: str, fact_schema: StructType) -> DataFrame:
    """Read the laid-out fact back with the month as text (no type guessing)."""
    schema = StructType(list(fact_schema.fields)
                        + [StructField("purchase_month", StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def partition_report(stored: DataFrame) -> DataFrame:
    return stored.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows"))


def _partition_report_sql() -> str:
    from orderlens.operators.warehouse import WAREHOUSE_CTES
    return f"""WITH {WAREHOUSE_CTES}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*)::BIGINT AS rows
FROM fact_order_items GROUP BY 1"""


# DuckDB text of the partition report of the laid-out fact.
FACT_LAYOUT_WRITE_SQL = _partition_report_sql()
