"""Distinct buyers and orders of any period, from small daily summaries that can be merged.

A summary holds a sketch of the ids it has seen, not the ids, and the sketch of
a period is the union of its days' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a sketch as a power of two: a standard error of about 0.3%, at most 128 KiB.
SKETCH_POWER = 17


def daily_buyers(executive: DataFrame, fact: DataFrame) -> DataFrame:
    """(date, customer_state, rows, buyers, orders): sketches of the people and orders of each day and state.

    ``executive`` has no buyers, so each row takes the one of its order in ``fact``.
    """
    people = fact.groupBy("order_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    orders = executive.groupBy("date", "customer_state", "order_id").agg(F.count(F.lit(1)).alias("rows"))
    return orders.join(people, "order_id").groupBy("date", "customer_state").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_POWER)).alias("buyers"),
        F.hll_sketch_agg("order_id", F.lit(SKETCH_POWER)).alias("orders"))


def period_buyers(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct buyers and orders of each state from the day ``first`` to ``last``, both included."""
    return daily.where(F.col("date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).groupBy("customer_state").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ("buyers", "orders")])


def buyers_by_months(daily: DataFrame) -> DataFrame:
    """The same for every pair of a first and a last month: (from_month, to_month, customer_state, buyers, orders).

    Days are merged to months first.  For each first month, the months after it
    are added one by one, so a period costs one further union.
    """
    months = daily.groupBy("customer_state", F.trunc("date", "month").alias("to_month")).agg(
        F.sum("rows").alias("rows"), *[F.hll_union_agg(name).alias(name) for name in ("buyers", "orders")])
    ends = daily.agg(F.trunc(F.min("date"), "month").alias("first"), F.trunc(F.max("date"), "month").alias("last")).first()
    calendar = F.sequence(F.lit(ends["first"]), F.lit(ends["last"]), F.expr("INTERVAL 1 MONTH"))
    empty = daily.select("customer_state").distinct().select(
        "customer_state", F.explode(calendar).alias("to_month"), F.lit(0).cast("long").alias("rows"),
        F.lit(None).cast("binary").alias("buyers"), F.lit(None).cast("binary").alias("orders"))
    whole = months.union(empty).groupBy("customer_state", "to_month").agg(
        F.sum("rows").alias("rows"), *[F.max(name).alias(name) for name in ("buyers", "orders")])
    spread = whole.withColumn("from_month", F.explode(F.filter(calendar, lambda month: month <= F.col("to_month"))))
    so_far = Window.partitionBy("customer_state", "from_month").orderBy("to_month")
    found = spread.select("from_month", "to_month", "customer_state", F.sum("rows").over(so_far).alias("rows"),
                          *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)), F.lit(0)).alias(name)
                            for name in ("buyers", "orders")])
    return found.where("rows > 0").drop("rows")
