"""Relational database sink and source through Spark's JDBC data source.

Spark's writer batches inserts per task (``batchsize``) and writes from all
tasks in parallel; ``numPartitions`` caps concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_SIZE = 4000


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = BATCH_SIZE,
               properties: dict | None = None, max_connections: int | None = None) -> None:
    """Replace ``table`` with ``df``: the table is emptied (kept) or created, then filled."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true").mode("overwrite"))
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None
              ) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
