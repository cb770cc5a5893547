"""Lasting changes of order volume, and products whose measures don't fit together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.linear import inverse

MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")

LEAST_WEEKS = 4
BREAK_COST = 3.0

# Rounds in which the bulk of all products is chosen anew, and its share of them.
BULK_ROUNDS = 8
BULK_SHARE = 0.75


def level_breaks(counts: list[int], least: int = LEAST_WEEKS, break_cost: float = BREAK_COST) -> list[tuple[int, float, float]]:
    """Split weekly counts into levels at the lowest total cost: (first week of the new level, mean before, mean after).

    A level costs the negative log likelihood of a constant rate, and each
    break a fixed amount.  Equal costs go to fewer breaks, then to earlier ones.
    """
    size = len(counts)
    totals = [0]
    for count in counts:
        totals.append(totals[-1] + count)

    def cost(start: int, end: int) -> float:
        orders = totals[end] - totals[start]
        return -orders * math.log(orders / (end - start)) if orders else 0.0

    # Best split of the first weeks: cost, number of breaks, and the breaks themselves.
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {}
    penalty = break_cost * math.log(size) if size else 0.0
    for end in range(least, size + 1):
        best[end] = (cost(0, end), 0, ())
        for start in range(least, end - least + 1):
            before, breaks, places = best[start]
            total = before + cost(start, end) + penalty
            margin = 1e-9 * max(1.0, abs(total))
            if total < best[end][0] - margin or (total <= best[end][0] + margin and (breaks + 1, (*places, start)) < best[end][1:]):
                best[end] = (total, breaks + 1, (*places, start))
    edges = [0, *best[size][2], size] if size in best else []
    means = [(totals[end] - totals[start]) / (end - start) for start, end in zip(edges, edges[1:])]
    return [(at, before, after) for at, before, after in zip(edges[1:], means, means[1:])]


def order_level_shifts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per lasting change of a state's weekly orders: (customer_state, week, before, after).

    Orders are counted by state and week first; a state's weeks then are one short list.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select(
        "customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(
        customers.select("customer_id", "customer_state"), "customer_id")
    daily = bought.groupBy("customer_state", "day").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    # Whole weeks between the first and the last day of all states.
    ends = daily.agg(F.date_trunc("week", F.date_add(F.min("day"), 6)).cast("date").alias("first"),
                     F.date_trunc("week", F.date_add(F.max("day"), 1)).cast("date").alias("end")).first()
    weeks = max((ends["end"] - ends["first"]).days // 7, 0) if ends["first"] else 0
    first, week = F.lit(ends["first"]).cast("date"), F.floor(F.date_diff("day", F.lit(ends["first"]).cast("date")) / 7).cast("int")
    counted = daily.where((F.col("day") >= first) & (F.col("day") < F.lit(ends["end"]).cast("date"))).groupBy(
        "customer_state", week.alias("week")).agg(F.sum("orders").alias("orders"))
    listed = counted.groupBy("customer_state").agg(F.map_from_entries(F.collect_list(F.struct("week", "orders"))).alias("orders"))
    series = listed.select("customer_state", F.transform(
        F.sequence(F.lit(0), F.lit(max(weeks - 1, 0))), lambda n: F.coalesce(F.try_element_at("orders", n), F.lit(0))).alias("counts"))
    breaks = F.udf(level_breaks, "array<struct<at: int, before: double, after: double>>", useArrow=False)
    return series.select("customer_state", F.inline(breaks("counts"))).select(
        "customer_state", F.date_add(first, F.col("at") * 7).alias("week"), "before", "after")


def distance(columns: list[str], centre: list[float], spread: list[list[float]]) -> Column:
    """Squared distance of a row from a centre, in units of the spread in each direction."""
    around = inverse(spread)
    away = [F.col(name) - F.lit(middle) for name, middle in zip(columns, centre)]
    return sum((F.lit(around[n][m]) * away[n] * away[m] for n in range(len(away)) for m in range(len(away))), F.lit(0.0))


def moments(rows: DataFrame, columns: list[str]) -> tuple[list[float], list[list[float]]]:
    """Means and covariances of a few columns, with a little added so that the latter have an inverse."""
    pairs = [(a, b) for n, a in enumerate(columns) for b in columns[n:]]
    found = rows.agg(*[F.avg(name) for name in columns], *[F.covar_pop(a, b) for a, b in pairs]).first()
    cells = dict(zip(pairs, found[len(columns):]))
    return list(found[:len(columns)]), [[(cells.get((a, b)) or cells.get((b, a)) or 0.0) + 1e-6 * (a == b) for b in columns]
                                        for a in columns]


def odd_product_measures(products: DataFrame) -> DataFrame:
    """(product_id, oddness) of all products with four measures above 0: how badly these fit together.

    Distances are taken on logarithms, so units don't matter.  They are relative
    to the bulk of all products: it starts from ranges around the medians and is
    then chosen again and again as the products nearest to its own centre, so
    that even many odd products don't count as normal.  Each round is one pass
    that returns a few numbers.
    """
    columns = [f"log_{name}" for name in MEASURES]
    logs = products.where(" AND ".join(f"{name} > 0" for name in MEASURES)).select(
        "product_id", *[F.log(F.col(name).cast("double")).alias(log) for name, log in zip(MEASURES, columns)]).checkpoint()
    quartiles = logs.agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in columns]).first()
    if quartiles[0] is None:
        return logs.select("product_id", F.lit(0.0).alias("oddness"))
    # Contrasts between measures start the search: an odd product is odd in these first.
    centre = [middle for _, middle, _ in quartiles]
    away = [F.col(name) - F.lit(middle) for name, middle in zip(columns, centre)]
    from_bulk = sum(((a - b) ** 2 for n, a in enumerate(away) for b in away[n + 1:]), F.lit(0.0))
    for _ in range(BULK_ROUNDS):
        ranked = logs.withColumn("from_bulk", from_bulk)
        limit = ranked.agg(F.percentile_approx("from_bulk", BULK_SHARE)).first()[0]
        from_bulk = distance(columns, *moments(ranked.where(F.col("from_bulk") <= limit), columns))
    return logs.select("product_id", F.sqrt(F.greatest(from_bulk, F.lit(0.0))).alias("oddness"))
