"""Running totals and consecutive ranks over a distributed sort.

A window with no partition pulls every row into one task.  Instead the rows
are range-partitioned on the sort key, the partition layout is pinned with a
reliable checkpoint (so partition ids stay stable when the plan is read
again), and each row's running total is its total inside its range
partition plus the totals of the lower partitions.  Only one sum per
partition (and group) travels to the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import shared_root


def running_total(df: DataFrame, order: list[Column], weight: Column | str, name: str,
                  partition_by: tuple[str, ...] = (), whole: str | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one.

    Rows are taken in ``order`` (restarting per ``partition_by`` group);
    ``order`` must break every tie.  Partition columns must not be null.
    ``whole`` names a further column for the sum over all rows of the group.
    """
    shared_root(df.sparkSession)
    keys = [*[F.col(c).asc() for c in partition_by], *order]
    w = F.col(weight) if isinstance(weight, str) else weight
    # No fixed partition count: adaptive execution merges adjacent small
    # ranges, which keeps them ordered, so a small input is not cut into
    # thousands of tiny checkpoint files on a large cluster.
    ranged = (df.withColumn("_w", w).repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_pid", *partition_by).agg(F.sum("_w").alias("_t"))
    lower = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *partition_by,
                            F.coalesce(F.sum("_t").over(lower), F.lit(0)).alias("_offset"),
                            *([F.sum("_t").over(Window.partitionBy(*partition_by)).alias(whole)] if whole else []))
    if not partition_by:
        offsets = F.broadcast(offsets)
    local = (Window.partitionBy("_pid", *partition_by).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(offsets, ["_pid", *partition_by])
            .withColumn(name, F.col("_offset") + F.sum("_w").over(local))
            .drop("_pid", "_offset", "_w"))


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank",
              partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (restarting per ``partition_by`` group)."""
    ranked = running_total(df, order, F.lit(1), name, partition_by)
    return ranked.withColumn(name, F.col(name).cast("int"))
