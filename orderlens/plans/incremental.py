"""A stored order-item fact and a monthly summary that later deliveries of orders bring up to date.

The fact lies in folders by purchase month, and a small table lists the
current ones.  An update reads the stored rows of the delivered orders,
writes only the months in which a row changed, and then publishes a new list,
so readers see all of an update or nothing.

The summary is corrected by differences: what an order counts now less what it
counted before.  A ledger keeps these differences by order, so their sum is
what an order counts at present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.layout import LAYOUT_KEYS, MAX_RECORDS_PER_FILE, with_purchase_month, write_table_layout
from orderlens.sources.tables import (current_version, list_dirs, new_version, path_exists, publish_together,
                                      publish_version, read_current, table_root, write_version)

SCHEMA = "analytics"
FOLDERS = "fact_month_folders"
NO_MONTH = "none"
LEDGER = "monthly_summary_ledger"
SUMMARY = "monthly_summary"

# Ids of a delivery with fewer orders are sent to all tasks, some 50 bytes each; stored rows then stay where they are.
BROADCAST_ORDERS = 1_000_000


def month_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The current folders of each purchase month of the stored fact."""
    if current_version(spark, root, SCHEMA, FOLDERS) is None:
        return {}
    folders: dict[str, list[str]] = {}
    for row in read_current(spark, root, SCHEMA, FOLDERS).collect():
        folders.setdefault(row.purchase_month, []).append(row.path)
    return folders


def by_month(fact: DataFrame) -> DataFrame:
    """Add ``purchase_month``, which is a folder's name and so never null."""
    return with_purchase_month(fact).fillna(NO_MONTH, ["purchase_month"])


def read_fact(spark: SparkSession, folders: dict[str, list[str]], like: DataFrame) -> DataFrame:
    """The rows in the given folders, with the columns of ``like``."""
    paths = [path for several in folders.values() for path in several]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def delivered_ids(delivered: DataFrame) -> DataFrame:
    """The distinct order ids of a delivery, marked for broadcast if they are few."""
    orders = delivered.select("order_id").distinct().checkpoint()
    return F.broadcast(orders) if orders.count() <= BROADCAST_ORDERS else orders


def compare_rows(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """(purchase_month, inserted, updated, unchanged, rows, earlier) of the delivered orders' rows.

    ``before`` holds the stored rows of the same orders; ``earlier`` counts them.
    """
    columns = delivered.columns
    both = (delivered.select(*columns, F.lit(1).alias("now"), F.lit(0).alias("earlier"))
            .union(before.select(*columns, F.lit(0), F.lit(1))))
    equal = both.groupBy(*columns).agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    same, now = F.col("earlier") > 0, F.col("now")
    items = Window.partitionBy("order_id", "order_item_id")
    return (by_month(equal).withColumn("item_known", F.max(same).over(items))
            .groupBy("purchase_month").agg(
                F.sum(F.when(~F.col("item_known"), now).otherwise(0)).alias("inserted"),
                F.sum(F.when(F.col("item_known") & ~same, now).otherwise(0)).alias("updated"),
                F.sum(F.when(same, now).otherwise(0)).alias("unchanged"),
                F.sum("earlier").alias("earlier"), F.max(now != F.col("earlier")).alias("changed")))


def update_fact(spark: SparkSession, root: str, delivered: DataFrame) -> DataFrame:
    """Replace the stored rows of all delivered orders, and store those of new orders.

    ``delivered`` holds the fact rows of the delivered orders; rows of other
    orders stay.  Only rows of delivered orders are compared and shuffled: in a
    changed month, the other rows are copied where they are read.  Returns
    (purchase_month, inserted, updated, unchanged), which counts each row of the
    fact once: inserted if its order item is new, and updated if no earlier row
    equals it in every column.
    """
    version = new_version()
    delivery = f"{root}/deliveries/{version}"
    delivered.write.parquet(delivery)
    delivered = spark.read.parquet(delivery)
    folders = month_folders(spark, root)
    stored, ids = read_fact(spark, folders, delivered), delivered_ids(delivered)
    before = stored.join(ids, "order_id", "left_semi").select(delivered.columns)
    months = {row.purchase_month: row for row in compare_rows(before, delivered).collect()}
    sizes = dict(map(tuple, by_month(stored).groupBy("purchase_month").count().collect()))

    changed = [month for month, row in months.items() if row.changed]
    if changed:
        path = f"{root}/{SCHEMA}/fact_months/{version}"
        write_table_layout(by_month(delivered).where(F.col("purchase_month").isin(changed)), f"{path}/delivered",
                           partition_by=LAYOUT_KEYS[:1], sort_by=LAYOUT_KEYS[1:])
        others = read_fact(spark, {month: folders[month] for month in changed if month in folders}, delivered)
        (by_month(others.join(ids, "order_id", "left_anti").select(delivered.columns)).sortWithinPartitions(*LAYOUT_KEYS)
         .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("purchase_month").parquet(f"{path}/others"))
        written = {(part, name.partition("=")[2]): f"{path}/{part}/{name}" for part in ("delivered", "others")
                   for name in list_dirs(spark, f"{path}/{part}")}
        listed = [(month, place) for month, paths in folders.items() if month not in changed for place in paths]
        listed += [(month, place) for (_, month), place in written.items()]
        table = spark.createDataFrame(listed, "purchase_month string, path string")
        publish_version(spark, root, SCHEMA, FOLDERS, write_version(table, root, SCHEMA, FOLDERS, version)[0])

    report = []
    for month in sorted(sizes.keys() | months.keys()):
        row = months.get(month)
        inserted, updated, same, earlier = row[1:5] if row else (0, 0, 0, 0)
        unchanged = same + sizes.get(month, 0) - earlier  # with the rows of other orders
        if inserted + updated + unchanged:
            report.append((None if month == NO_MONTH else month, inserted, updated, unchanged))
    return spark.createDataFrame(report, "purchase_month string, inserted long, updated long, unchanged long")


# What an order counts in its month and state; sums of differences have the same columns.
FIGURES = {"items": "long", "revenue": "decimal(20,2)", "late_items": "long", "delivered_items": "long",
           "delivery_days": "long"}


def order_figures(executive: DataFrame) -> DataFrame:
    """What each order counts: (order_id, month, customer_state) and the figures of its items."""
    return executive.groupBy("order_id", F.trunc("date", "month").alias("month"), "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("total_item_value").cast("decimal(20,2)").alias("revenue"),
        F.count_if(F.col("is_late") == 1).alias("late_items"), F.count("actual_delivery_days").alias("delivered_items"),
        F.coalesce(F.sum("actual_delivery_days"), F.lit(0)).cast("long").alias("delivery_days"))


def added_up(rows: DataFrame, *keys: str, more: tuple[str, ...] = ()) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(F.coalesce(name, F.lit(0))).cast(kind).alias(name) for name, kind in FIGURES.items()],
                                   *[F.sum(name).alias(name) for name in more])


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The differences of all published updates, by order; None before the first."""
    base = table_root(root, SCHEMA, LEDGER)
    paths = [f"{base}/{name}" for name in list_dirs(spark, base) if path_exists(spark, f"{root}/{SCHEMA}/_PUBLISHED/{name}")]
    return spark.read.parquet(*paths) if paths else None


def update_summary(spark: SparkSession, root: str, orders: DataFrame, executive: DataFrame) -> int:
    """Correct the stored monthly summary by a delivery; returns how many orders had changed.

    ``orders`` (order_id) names the delivered orders, and ``executive`` holds
    their rows of the executive view.  An order that counts as before leaves the
    summary alone, so the same delivery can be applied again.  The ledger and the
    summary become current together.
    """
    version = new_version()
    now = order_figures(executive)
    ledger = read_ledger(spark, root)
    if ledger is not None:
        minus = [(-F.col(name)).cast(kind).alias(name) for name, kind in FIGURES.items()]
        counted = ledger.join(delivered_ids(orders), "order_id", "left_semi")
        now = now.withColumn("counts", F.lit(1)).union(
            counted.select("order_id", "month", "customer_state", *minus, -F.col("counts")))
    else:
        now = now.withColumn("counts", F.lit(1))
    differences = added_up(now, "order_id", "month", "customer_state", more=("counts",)).where(
        " OR ".join(f"{name} <> 0" for name in (*FIGURES, "counts")))
    path, changed = write_version(differences, root, SCHEMA, LEDGER, version)
    if not changed and ledger is not None:
        return 0
    rows = spark.read.parquet(path).withColumnRenamed("counts", "orders").drop("order_id")
    if ledger is not None:
        rows = rows.unionByName(read_current(spark, root, SCHEMA, SUMMARY))
    summary = added_up(rows, "month", "customer_state", more=("orders",)).where("orders <> 0")
    write_version(summary, root, SCHEMA, SUMMARY, version)
    publish_together(spark, root, SCHEMA, version, {SUMMARY: summary.schema})
    return spark.read.parquet(path).select("order_id").distinct().count()


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary: sales and delivery by month and customer state."""
    return read_current(spark, root, SCHEMA, SUMMARY).select(
        "month", "customer_state", "items", "orders", "revenue", "late_items", "delivered_items",
        F.try_divide(F.col("delivery_days").cast("double"), "delivered_items").alias("avg_delivery_days"))
