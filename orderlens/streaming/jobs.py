"""Streaming jobs over folders of arriving raw files.

Exactly-once output comes from two mechanisms:

* append jobs write through the parquet file sink, whose commit log lists
  only the files of committed batches, so a replayed batch is never read
  twice;
* running aggregates are stateful (the state store lives in the checkpoint)
  and emit their whole current table after each batch (complete mode; the
  table has one row per calendar day and status, so it stays small).  Each
  batch writes into its own ``batch_id=N/attempt=<id>`` folder, which Spark
  marks with ``_SUCCESS`` only when complete; readers take one finished
  attempt of the newest batch, so a read costs one small table however long
  the stream has run, and a replayed batch never duplicates rows;
* sums that need a join are taken within each batch and written in the same
  way; readers add up one finished attempt of every batch.

No watermark is set: late rows (purchases long before their neighbours)
must still count.  The aggregation state is one row per group (a calendar
day and status), so it grows with the calendar, not with the number of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.durations import order_status_label
from orderlens.operators import cleaning
from orderlens.operators.delivery import with_delivery_metrics
from orderlens.schemas import RAW_SCHEMAS
from orderlens.session import require_utc
from orderlens.sources.tables import list_dirs, path_exists

ALERT_COLUMNS = ("order_id", "clean_order_status", "order_estimated_delivery_date",
                 "order_delivered_customer_date", "delivery_variance_days")


def read_raw_stream(spark: SparkSession, table: str, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``source_dir`` for one raw table."""
    require_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# State partitions of a running aggregate; fixed for the life of its checkpoint.
STATE_PARTITIONS = 32


def _run(writer, spark: SparkSession | None = None, partitions: int | None = None) -> None:
    """Run until the available input is processed.

    A stateful query takes its state partition count from the session when
    it first starts and keeps it for the checkpoint's life, so it is set
    explicitly: a calendar-sized state needs a few partitions, not the
    hundreds of thousands a large batch shuffle uses.
    """
    if spark is not None and partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(df: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append every row of the stream once to a parquet folder; resumable."""
    _run(df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))


def write_attempt(batch: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write a batch's result to a folder of its own; a replay writes another one."""
    batch.write.mode("errorifexists").parquet(f"{sink_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def aggregate_stream(df: DataFrame, keys: list[Column], aggs: list[Column], sink_dir: str,
                     checkpoint_dir: str, state_partitions: int = STATE_PARTITIONS) -> None:
    """Maintain ``aggs`` per group; each batch writes the full current table once."""
    grouped = df.groupBy(*keys).agg(*aggs)
    _run(grouped.writeStream.outputMode("complete")
         .foreachBatch(lambda batch, batch_id: write_attempt(batch, sink_dir, batch_id))
         .option("checkpointLocation", checkpoint_dir), df.sparkSession, state_partitions)


def finished_batches(spark: SparkSession, sink_dir: str) -> dict[int, str]:
    """One finished attempt of every batch that has any."""
    found = {}
    for name in list_dirs(spark, sink_dir):
        if name.startswith("batch_id="):
            folder = f"{sink_dir}/{name}"
            done = [attempt for attempt in sorted(list_dirs(spark, folder))
                    if path_exists(spark, f"{folder}/{attempt}/_SUCCESS")]
            if done:
                found[int(name.split("=", 1)[1])] = f"{folder}/{done[0]}"
    if not found:
        raise FileNotFoundError(f"no finished batch under {sink_dir}")
    return found


def latest_groups(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current table: one finished attempt of the newest batch."""
    batches = finished_batches(spark, sink_dir)
    return spark.read.parquet(batches[max(batches)])


# -- the jobs -----------------------------------------------------------------

def ingest_orders(spark: SparkSession, source_dir: str, sink_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Clean arriving raw orders into the staging orders folder, each row once."""
    stream = read_raw_stream(spark, "raw_orders", source_dir, max_files_per_trigger)
    append_stream(cleaning.clean_orders(stream), sink_dir, checkpoint_dir)


def late_delivery_alerts(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """One alert per arriving order delivered a whole day or more past its estimate."""
    stream = read_raw_stream(spark, "raw_orders", source_dir, max_files_per_trigger)
    alerts = (with_delivery_metrics(cleaning.clean_orders(stream))
              .filter(F.col("is_late") == 1).select(*ALERT_COLUMNS))
    append_stream(alerts, sink_dir, checkpoint_dir)


def order_status_counts(spark: SparkSession, source_dir: str, sink_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Running count of orders per purchase date and cleaned status."""
    orders = cleaning.clean_orders(
        read_raw_stream(spark, "raw_orders", source_dir, max_files_per_trigger))
    keyed = orders.select(
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        order_status_label(F.col("order_status"), F.col("order_delivered_customer_date"))
        .alias("clean_order_status"))
    aggregate_stream(keyed, [F.col("purchase_date"), F.col("clean_order_status")],
                     [F.count(F.lit(1)).alias("orders")], sink_dir, checkpoint_dir)


def review_daily_scores(spark: SparkSession, source_dir: str, sink_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Running daily review counts, mean score and negative reviews by creation date."""
    reviews = cleaning.clean_order_reviews(
        read_raw_stream(spark, "raw_order_reviews", source_dir, max_files_per_trigger))
    score = F.col("review_score")
    aggregate_stream(reviews, [F.to_date("review_creation_date").alias("creation_date")],
                     [F.count(F.lit(1)).alias("reviews"), F.avg(score).alias("avg_score"),
                      F.count_if(score.isin(1, 2)).alias("negative")],
                     sink_dir, checkpoint_dir)


def item_daily_revenue(spark: SparkSession, source_dir: str, orders: DataFrame, sink_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       buckets: int | None = None) -> None:
    """Items and revenue per purchase date of arriving items joined to static orders.

    ``orders`` is the cleaned orders table (unmatched items drop out, repeated
    orders multiply).  Each batch first sums its items by order, so an order
    with many items is one row in the join.  ``daily_revenue`` adds up the batches.

    If ``orders`` is a table in ``buckets`` by order_id (``layout.write_buckets``),
    only the batch's rows move to meet it.
    """
    items = cleaning.clean_order_items(
        read_raw_stream(spark, "raw_order_items", source_dir, max_files_per_trigger))
    dated = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_attempt(_add_up(sold_orders(batch, buckets).join(dated, "order_id")), sink_dir, batch_id)

    _run(items.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))


def sold_orders(items: DataFrame, buckets: int | None = None) -> DataFrame:
    """Items and revenue by order, dealt like a table of orders in ``buckets``."""
    dealt = items.repartition(buckets, "order_id") if buckets else items
    return dealt.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))


def _add_up(sold: DataFrame) -> DataFrame:
    return sold.groupBy("purchase_date").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def daily_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Items and revenue per purchase date over all batches of ``item_daily_revenue``."""
    return _add_up(spark.read.parquet(*finished_batches(spark, sink_dir).values()))


def read_appended(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of committed batches of an append job (the sink's log filters the rest)."""
    return spark.read.parquet(sink_dir)
