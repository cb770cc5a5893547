"""The order-item fact stored so that lookups by one of several columns read few files.

Each column's values are cut into ranges that hold about as many rows each, and
rows are ordered by the interleaved bits of their ranges' numbers: a curve on
which neighbours are close in every column.  A file holds a stretch of the
curve and so a narrow range of each column.  A small table lists these ranges,
from which a lookup picks its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import running_total
from orderlens.sources.tables import (current_version, new_version, publish_version, read_current, table_root,
                                      write_version)

SCHEMA = "analytics"
TABLE = "fact_lookups"
FILES = "fact_lookup_files"
LOOKUP_COLUMNS = ("product_id", "customer_unique_id", "product_category_name_english")

# Each column is cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 5
LEAST_FILES = 96
SMALL_ROWS = 10_000
FILE_ROWS = 2_000_000


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with the English category of their product; null without a match."""
    return fact.join(products.select("product_id", "product_category_name_english"), "product_id", "left").select(
        *fact.columns, "product_category_name_english")


def range_starts(rows: DataFrame, column: str, ranges: int) -> list[str]:
    """The first value of each range but the lowest, with about as many rows in each."""
    values = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    placed = running_total(values.withColumn("all", F.lit(1)), [F.col(column).asc()], "n", "until", ("all",), whole="total")
    number = F.floor((F.col("until") - 1) * ranges / F.col("total"))
    starts = placed.groupBy(number.alias("range")).agg(F.min(column).alias("start")).orderBy("start").collect()
    return [row.start for row in starts[1:]]


def curve_place(starts: dict[str, list[str]]) -> Column:
    """Interleaved bits of the numbers of the ranges that a row's values lie in; nulls lie lowest."""
    place = F.lit(0).cast("long")
    for at, (column, firsts) in enumerate(starts.items()):
        number = sum((F.coalesce(F.col(column) >= F.lit(first), F.lit(False)).cast("long") for first in firsts), F.lit(0).cast("long"))
        for bit in range(RANGE_BITS):
            place = place + F.shiftleft(F.shiftright(number, bit) % 2, bit * len(starts) + at)
    return place


def store_lookups(spark: SparkSession, root: str, rows: DataFrame, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> None:
    """Store ``rows`` for lookups by each of ``columns``, in place of what was stored before."""
    version = new_version()
    size = rows.count()
    files = 1 if size < SMALL_ROWS else max(LEAST_FILES, size // FILE_ROWS)
    starts = {column: range_starts(rows, column, 1 << RANGE_BITS) for column in columns}
    path = f"{table_root(root, SCHEMA, TABLE)}/version={version}"
    # Within a range of every column, rows go by the columns themselves, which also cuts up a frequent value.
    keys = ["_place", *columns, "order_id"]
    (rows.withColumn("_place", curve_place(starts)).repartitionByRange(files, *keys).sortWithinPartitions(*keys)
     .drop("_place").write.parquet(path))
    ends = [end(column).alias(f"{name}_{column}") for column in columns for name, end in (("least", F.min), ("most", F.max))]
    spans = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *ends)
    listed, _ = write_version(spans, root, SCHEMA, FILES, version)
    publish_version(spark, root, SCHEMA, TABLE, path)
    publish_version(spark, root, SCHEMA, FILES, listed)


def look_up(spark: SparkSession, root: str, column: str, value: str) -> DataFrame:
    """All stored rows with a value in a column, read from the files whose range holds it."""
    spans = read_current(spark, root, SCHEMA, FILES)
    chosen = spans.where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}"))).select("file").collect()
    whole = spark.read.parquet(current_version(spark, root, SCHEMA, TABLE))
    found = spark.read.schema(whole.schema).parquet(*[row.file for row in chosen]) if chosen else whole.limit(0)
    return found.where(F.col(column) == value)


def lookup_report(spark: SparkSession, root: str, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> DataFrame:
    """For each column: its distinct values, the rows and files stored, and the files that a lookup reads on average.

    A file serves the values from its least to its greatest.  Their number is
    the difference of the two ends' ranks, so no value is held against all files.
    """
    spans, stored = read_current(spark, root, SCHEMA, FILES), read_current(spark, root, SCHEMA, TABLE)
    parts = []
    for column in columns:
        values = stored.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
        ranks = running_total(values, [F.col("value").asc()], F.lit(1).cast("long"), "rank").checkpoint()
        ends = spans.join(ranks.select(F.col("value").alias(f"least_{column}"), F.col("rank").alias("first")), f"least_{column}", "left") \
            .join(ranks.select(F.col("value").alias(f"most_{column}"), F.col("rank").alias("last")), f"most_{column}", "left")
        count = F.lit(ranks.count()).cast("long")
        parts.append(ends.agg(
            F.lit(column).alias("lookup_column"), count.alias("distinct_values"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("files"),
            F.try_divide(F.sum(F.col("last") - F.col("first") + 1).cast("double"), count).alias("avg_files")))
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report
