"""Dashboard measures over the serving views and the fact.

Each measure takes an already filtered view and groups by the columns the
dashboard slices on.  Distinct order counts are computed in two steps: rows
are first collapsed to one row per (group, order) and only then counted, so
a hot group (one seller may hold a third of all items) is pre-aggregated
on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.durations import DELIVERED
from orderlens.operators.views import VIEW_CTES, sentiment_weights

REVENUE = DecimalType(20, 2)


def _month(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def _revenue(c: str = "total_item_value") -> Column:
    return F.sum(c).cast(REVENUE)


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null for fewer than two pairs or a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def per_order_rollup(df: DataFrame, by: list[str], sums: dict[str, Column]) -> DataFrame:
    """Collapse rows to one per (group, order) with partial sums; the first shuffle step."""
    return df.groupBy(*by, "order_id").agg(F.count(F.lit(1)).alias("_rows"),
                                          *[expr.alias(name) for name, expr in sums.items()])


# -- executive view ---------------------------------------------------------

def state_monthly_revenue(executive: DataFrame) -> DataFrame:
    """Revenue, orders, items and on-time rate per customer state and month."""
    per_order = per_order_rollup(
        executive.withColumn("month", _month("date")), ["customer_state", "month"],
        {"revenue": F.sum("total_item_value"), "late": F.sum("is_late")})
    return per_order.groupBy("customer_state", "month").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rows").alias("items"),
        (1.0 - F.sum("late") / F.sum("_rows")).alias("on_time_rate"),
        F.sum("late").cast("bigint").alias("late_items"),
    )


def total_revenue(executive: DataFrame, by: tuple[str, ...] = ("year", "quarter")
                  ) -> DataFrame:
    """Revenue and items per group plus one overall row with the group columns null."""
    return executive.groupingSets([list(by), []], *by).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("items"))


def monthly_order_volume(executive: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct orders per calendar month (optionally per extra groups)."""
    keyed = executive.select(*by, _month("date").alias("month"), "order_id").distinct()
    return keyed.groupBy("month", *by).agg(F.count(F.lit(1)).alias("orders"))


def approx_monthly_order_volume(executive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct orders per month and customer state from a HyperLogLog++ sketch."""
    return executive.groupBy(_month("date").alias("month"), "customer_state").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders"))


def on_time_delivery_rate(executive: DataFrame, by: tuple[str, ...] = ("customer_state",)
                          ) -> DataFrame:
    """Share of rows not late, over all rows and over delivered rows only."""
    delivered = F.col("clean_order_status") == DELIVERED
    return executive.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (1.0 - F.avg("is_late")).alias("on_time_rate"),
        F.count_if(delivered).alias("delivered_rows"),
        (1.0 - F.avg(F.when(delivered, F.col("is_late")))).alias("on_time_rate_delivered"),
    )


def executive_kpi_cards(executive: DataFrame) -> DataFrame:
    """Per year: revenue, orders, on-time rate, item-weighted delivery days, buyer states."""
    # An order has one buyer and so one state: states count orders, and years count states.
    days = F.col("actual_delivery_days")
    per_order = per_order_rollup(executive, ["year", "customer_state"], {
        "revenue": F.sum("total_item_value"), "late": F.sum("is_late"), "judged": F.count("is_late"),
        "days": F.sum(days), "delivered": F.count(days)})
    totals = ("revenue", "late", "judged", "days", "delivered")
    per_state = per_order.groupBy("year", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in totals])
    return per_state.groupBy("year").agg(
        _revenue("revenue").alias("revenue"), F.sum("orders").alias("orders"),
        (1.0 - F.try_divide(F.sum("late"), F.sum("judged"))).alias("on_time_rate"),
        F.try_divide(F.sum("days").cast("double"), F.sum("delivered")).alias("avg_delivery_days"),
        F.count("customer_state").alias("customer_states"))


# -- fact-grain reports -----------------------------------------------------

def category_monthly_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue, late rate and delivery days per English category and purchase month."""
    joined = fact.join(products.select("product_id", "product_category_name_english"),
                       "product_id")
    return joined.groupBy("product_category_name_english",
                          _month("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        _revenue().alias("revenue"),
        F.avg("is_late").alias("late_rate"),
        F.avg("actual_delivery_days").alias("avg_delivery_days"),
    )


def seller_scorecard_monthly(fact: DataFrame) -> DataFrame:
    """Items, orders, revenue, processing days and late rate per seller and purchase month."""
    per_order = per_order_rollup(
        fact.withColumn("month", _month("order_purchase_timestamp")), ["seller_id", "month"],
        {"revenue": F.sum("total_item_value"), "late": F.sum("is_late"),
         "proc_sum": F.sum("seller_processing_days"),
         "proc_n": F.count("seller_processing_days")})
    return per_order.groupBy("seller_id", "month").agg(
        F.sum("_rows").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.try_divide(F.sum("proc_sum").cast("double"), F.sum("proc_n")).alias("avg_processing_days"),
        (F.sum("late") / F.sum("_rows")).alias("late_rate"),
    )


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, orders, paid value and instalments per payment type and purchase month."""
    months = (orders.select("order_id", _month("order_purchase_timestamp").alias("month"))
              .filter(F.col("month").isNotNull()))
    joined = payments.join(months, "order_id")
    per_order = per_order_rollup(joined, ["payment_type", "month"], {
        "value": F.sum("payment_value"), "inst_sum": F.sum("payment_installments"),
        "inst_n": F.count("payment_installments")})
    return per_order.groupBy("payment_type", "month").agg(
        F.sum("_rows").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast(REVENUE).alias("value"),
        F.try_divide(F.sum("inst_sum").cast("double"), F.sum("inst_n")).alias("avg_installments"),
    )


def route_risk(fact: DataFrame, sellers: DataFrame, customers: DataFrame,
               reviews: DataFrame) -> DataFrame:
    """Items, transit days, late rate and review score per seller state -> customer state."""
    order_scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("order_score"))
    matched = (fact.select("order_id", "seller_id", "customer_unique_id",
                           "carrier_transit_days", "is_late")
               .join(sellers.select("seller_id", "seller_state"), "seller_id")
               .join(customers.select("customer_unique_id", "customer_state"),
                     "customer_unique_id")
               .join(order_scores, "order_id", "left"))
    return matched.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("carrier_transit_days").alias("avg_transit_days"),
        F.avg("is_late").alias("late_rate"),
        F.avg("order_score").alias("avg_score"),
    )


# -- bottleneck view ----------------------------------------------------------

def phase_durations(bottleneck: DataFrame, by: tuple[str, ...] = ("seller_state",)) -> DataFrame:
    """Mean processing and transit days per group, weighted by item rows."""
    return bottleneck.groupBy(*by).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("seller_processing_days").alias("avg_processing_days"),
        F.avg("carrier_transit_days").alias("avg_transit_days"),
    )


def phase_targets(bottleneck: DataFrame, processing_target: float = 3.0,
                  transit_target: float = 7.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean processing and transit days against their targets (met when strictly below).

    Two rows overall, or two rows per group of ``by``.
    """
    means = bottleneck.groupBy(*by).agg(F.avg("seller_processing_days").alias("p"),
                                        F.avg("carrier_transit_days").alias("t"))
    rows = F.array(
        F.struct(F.lit("seller_processing").alias("phase"), F.col("p").alias("days"),
                 F.lit(float(processing_target)).alias("target")),
        F.struct(F.lit("carrier_transit").alias("phase"), F.col("t").alias("days"),
                 F.lit(float(transit_target)).alias("target")))
    return means.select(*by, F.inline(rows)).withColumn("met", F.col("days") < F.col("target"))


def waterfall_days(bottleneck: DataFrame, steps: tuple[int, ...] = (1, 2, 3),
                   by: tuple[str, ...] = ("product_category_name_english",)) -> DataFrame:
    """Days of each waterfall step per group: 1 is processing, 2 is transit, others none."""
    means = phase_durations(bottleneck, by)
    step = F.col("step")
    return (means.withColumn("step", F.explode(F.array(*[F.lit(int(s)) for s in steps])))
            .select(*by, "step",
                    F.when(step == 1, F.col("avg_processing_days"))
                    .when(step == 2, F.col("avg_transit_days")).alias("days")))


def waterfall_cumulative(waterfall: DataFrame,
                         by: tuple[str, ...] = ("product_category_name_english",)) -> DataFrame:
    """Start and end of each non-empty waterfall bar; a group holds one row per step."""
    bars = waterfall.filter(F.col("days").isNotNull())
    earlier = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("days").over(earlier), F.lit(0.0))
    return bars.select(*by, "step", start.alias("start"), (start + F.col("days")).alias("end"))


def volume_vs_delivery(bottleneck: DataFrame,
                       by: tuple[str, ...] = ("product_category_name_english",)) -> DataFrame:
    """Mean volume, weight and delivery days per group and the volume-days correlation.

    Zero volume or weight means unmeasured and is left out.
    """
    volume = F.col("product_volume_cm3").cast("double")
    weight = F.col("product_weight_g").cast("double")
    days = F.col("actual_delivery_days").cast("double")
    pair = (volume > 0) & days.isNotNull()
    return bottleneck.groupBy(*by).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(F.when(volume > 0, volume)).alias("avg_volume_cm3"),
        F.avg(F.when(weight > 0, weight)).alias("avg_weight_g"),
        F.avg(days).alias("avg_delivery_days"),
        F.count_if(pair).alias("pairs"),
        pearson(F.when(pair, volume), F.when(pair, days)).alias("volume_days_r"),
    )


# -- sentiment view -----------------------------------------------------------
# Sentiment measures weigh each review by its order's item count.  They take
# either the pair view or its weighted form (``views.sentiment_summary``),
# which gives the same numbers without expanding orders into item x review
# pairs.

def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den)


def negative_review_rate(sentiment: DataFrame, by: tuple[str, ...] = ("seller_state",)
                         ) -> DataFrame:
    """Share of 1- and 2-star scores among scored rows; 0 when a group has no scores."""
    w = sentiment_weights(sentiment)
    return (w.groupBy(*by).agg(F.sum("scored").cast("long").alias("scored"),
                               F.sum("negative").cast("long").alias("negative"))
            .withColumn("rate", F.coalesce(_ratio(F.col("negative"), F.col("scored")),
                                           F.lit(0.0))))


def late_review_penalty(sentiment: DataFrame,
                        by: tuple[str, ...] = ("product_category_name_english",)) -> DataFrame:
    """Mean score of late rows, of other rows, and late minus other (negative is a penalty)."""
    w = sentiment_weights(sentiment)
    late = F.col("is_late") == 1
    on_time = F.col("is_late") == 0

    def part(cond: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0))

    return (w.groupBy(*by).agg(
        part(late, "scored").cast("long").alias("late_rows"),
        part(on_time, "scored").cast("long").alias("on_time_rows"),
        _ratio(part(late, "score_sum"), part(late, "scored")).alias("late_score"),
        _ratio(part(on_time, "score_sum"), part(on_time, "scored")).alias("on_time_score"))
        .withColumn("penalty", F.col("late_score") - F.col("on_time_score")))


def review_by_delivery_variance(sentiment: DataFrame) -> DataFrame:
    """Rows, scored rows and mean score for each delivery variance day."""
    w = sentiment_weights(sentiment)
    return w.groupBy("delivery_variance_days").agg(
        F.sum("pair_rows").cast("long").alias("rows"),
        F.sum("scored").cast("long").alias("scored"),
        _ratio(F.sum("score_sum"), F.sum("scored")).alias("avg_score"))


def seller_sentiment(sentiment: DataFrame, min_orders: int = 1) -> DataFrame:
    """Per (seller, state): distinct orders, mean score, late rate and negative rate."""
    w = sentiment_weights(sentiment)
    per_order = per_order_rollup(w, ["seller_id", "seller_state"], {
        "score_sum": F.sum("score_sum"), "scored": F.sum("scored"),
        "negative": F.sum("negative"), "pairs": F.sum("pair_rows"),
        "late": F.sum(F.col("is_late") * F.col("pair_rows"))})
    return (per_order.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        _ratio(F.sum("score_sum"), F.sum("scored")).alias("avg_score"),
        _ratio(F.sum("late"), F.sum("pairs")).alias("late_rate"),
        F.coalesce(_ratio(F.sum("negative"), F.sum("scored")), F.lit(0.0))
        .alias("negative_rate"))
        .filter(F.col("orders") >= min_orders))


def seller_risk_matrix(sentiment: DataFrame, min_orders: int = 1,
                       top: int | None = None) -> DataFrame:
    """Sellers ranked by mean score, worst first (nulls last, ties by id and state).

    ``top`` keeps only the first ranks, for a report of the worst sellers.
    """
    from orderlens.operators.ranking import rank_rows
    scored = seller_sentiment(sentiment, min_orders)
    ranked = rank_rows(scored, [F.col("avg_score").asc_nulls_last(), F.col("seller_id").asc(),
                                F.col("seller_state").asc()], "rank")
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


BOTTLENECK_DRIVERS = ("seller_processing_days", "carrier_transit_days", "product_weight_g",
                      "product_volume_cm3")


def bottleneck_review_impact(fact: DataFrame, reviews: DataFrame, products: DataFrame
                             ) -> DataFrame:
    """Correlation and slope of review score against each fulfilment driver.

    The statistics are over item x review pairs of an order, but pairs are
    never formed: reviews are reduced to per-order totals (scored count k,
    sum and sum of squares of scores, lowest and highest score) and each
    item's driver value x is weighted by its order's k.  A first aggregation
    gives each driver's pair count and means; a second sums the centred
    products.  Constant columns are detected from their extremes, so a
    constant driver or score gives null exactly as the definition requires.
    Every driver is always reported.
    """
    score = F.col("review_score").cast("double")
    per_order = (reviews.filter(score.isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("k"), F.sum(score).alias("s1"),
        F.sum(score * score).alias("s2"), F.min(score).alias("lo_y"),
        F.max(score).alias("hi_y")))
    items = (fact.select("order_id", "product_id", "seller_processing_days",
                         "carrier_transit_days")
             .join(per_order, "order_id")
             .join(products.select("product_id", "product_weight_g", "product_volume_cm3"),
                   "product_id"))
    long = items.select("k", "s1", "s2", "lo_y", "hi_y", F.inline(F.array(*[
        F.struct(F.lit(d).alias("driver"),
                 (F.when(F.col(d) > 0, F.col(d)) if d.startswith("product_") else F.col(d))
                 .cast("double").alias("x")) for d in BOTTLENECK_DRIVERS])))
    long = long.filter(F.col("x").isNotNull())
    means = long.groupBy("driver").agg(
        F.sum("k").alias("n"), (F.sum(F.col("k") * F.col("x")) / F.sum("k")).alias("mx"),
        (F.sum("s1") / F.sum("k")).alias("my"),
        (F.min("x") == F.max("x")).alias("x_const"),
        (F.min("lo_y") == F.max("hi_y")).alias("y_const"))
    dx = F.col("x") - F.col("mx")
    # One row for each driver: always small enough to send to every task.
    sums = long.join(F.broadcast(means), "driver").groupBy("driver", "n", "x_const", "y_const").agg(
        F.sum(F.col("k") * dx * dx).alias("sxx"),
        F.sum(dx * (F.col("s1") - F.col("k") * F.col("my"))).alias("sxy"),
        F.sum(F.col("s2") - 2 * F.col("my") * F.col("s1")
              + F.col("k") * F.col("my") * F.col("my")).alias("syy"))
    usable = (F.col("n") >= 2) & ~F.col("x_const")
    drivers = fact.sparkSession.createDataFrame([(d,) for d in BOTTLENECK_DRIVERS],
                                                "driver string")
    return drivers.join(sums, "driver", "left").select(
        "driver", F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("n"),
        F.when(usable & ~F.col("y_const"),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        F.when(usable, F.col("sxy") / F.col("sxx")).alias("slope"))


def review_fanout_audit(fact: DataFrame, reviews: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Orders with several reviews: items, reviews, sentiment rows and distinct review ids.

    ``sentiment`` is the pair view or its weighted summary.
    """
    items = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    multi = (reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"),
                                             F.count_distinct("review_id")
                                             .alias("distinct_review_ids"))
             .filter(F.col("reviews") >= 2))
    fanout = sentiment_weights(sentiment).groupBy("order_id").agg(
        F.sum("pair_rows").alias("sentiment_rows"))
    return (multi.join(items, "order_id").join(fanout, "order_id", "left")
            .select("order_id", "items", "reviews",
                    F.coalesce("sentiment_rows", F.lit(0)).cast("bigint").alias("sentiment_rows"),
                    "distinct_review_ids"))


def zip_geography_orphans(customers: DataFrame, sellers: DataFrame,
                          geography: DataFrame) -> DataFrame:
    """Customer and seller zip prefixes that have no geocode, with their row counts."""
    known = geography.select(F.col("zip_code_prefix"))
    parties = (customers.select(F.lit("customer").alias("party"),
                                F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
               .unionByName(sellers.select(F.lit("seller").alias("party"),
                                           F.col("seller_zip_code_prefix")
                                           .alias("zip_code_prefix"))))
    counted = (parties.filter(F.col("zip_code_prefix").isNotNull())
               .groupBy("party", "zip_code_prefix").agg(F.count(F.lit(1)).alias("rows")))
    return counted.join(known, "zip_code_prefix", "left_anti").select(
        "party", "zip_code_prefix", "rows")


# ---------------------------------------------------------------------------
# DuckDB text of the measures, over the view CTEs.

def _q(body: str) -> str:
    return f"WITH {VIEW_CTES}\n{body}"


MONTH = "CAST(date_trunc('month', date) AS DATE)"
PURCHASE_MONTH = "CAST(date_trunc('month', order_purchase_timestamp) AS DATE)"

STATE_MONTHLY_REVENUE_SQL = _q(f"""SELECT customer_state, {MONTH} AS month,
  CAST(sum(total_item_value) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS items,
  1.0 - avg(is_late) AS on_time_rate, sum(is_late)::BIGINT AS late_items
FROM vw_executive_overview GROUP BY 1, 2""")

TOTAL_REVENUE_SQL = _q("""SELECT year, quarter, CAST(sum(total_item_value) AS DECIMAL(20,2))
  AS revenue, count(*)::BIGINT AS items
FROM vw_executive_overview GROUP BY GROUPING SETS ((year, quarter), ())""")

MONTHLY_ORDER_VOLUME_SQL = _q(f"""SELECT {MONTH} AS month, count(DISTINCT order_id)::BIGINT
  AS orders FROM vw_executive_overview GROUP BY 1""")

ON_TIME_DELIVERY_RATE_SQL = _q("""SELECT customer_state, count(*)::BIGINT AS rows,
  1.0 - avg(is_late) AS on_time_rate,
  count(*) FILTER (WHERE clean_order_status = 'delivered')::BIGINT AS delivered_rows,
  1.0 - avg(is_late) FILTER (WHERE clean_order_status = 'delivered') AS on_time_rate_delivered
FROM vw_executive_overview GROUP BY 1""")

EXECUTIVE_KPI_CARDS_SQL = _q("""SELECT year, CAST(sum(total_item_value) AS DECIMAL(20,2)) AS revenue,
  count(DISTINCT order_id)::BIGINT AS orders, 1.0 - avg(is_late) AS on_time_rate,
  avg(actual_delivery_days) AS avg_delivery_days,
  count(DISTINCT customer_state)::BIGINT AS customer_states
FROM vw_executive_overview GROUP BY 1""")

CATEGORY_MONTHLY_TREND_SQL = _q(f"""SELECT p.product_category_name_english,
  CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month,
  count(*)::BIGINT AS items, CAST(sum(f.total_item_value) AS DECIMAL(20,2)) AS revenue,
  avg(f.is_late) AS late_rate, avg(f.actual_delivery_days) AS avg_delivery_days
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id GROUP BY 1, 2""")

SELLER_SCORECARD_MONTHLY_SQL = _q(f"""SELECT seller_id, {PURCHASE_MONTH} AS month,
  count(*)::BIGINT AS items, count(DISTINCT order_id)::BIGINT AS orders,
  CAST(sum(total_item_value) AS DECIMAL(20,2)) AS revenue,
  avg(seller_processing_days) AS avg_processing_days, avg(is_late) AS late_rate
FROM fact_order_items GROUP BY 1, 2""")

PAYMENT_MIX_BY_MONTH_SQL = _q(f"""SELECT p.payment_type,
  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
  count(*)::BIGINT AS payments, count(DISTINCT p.order_id)::BIGINT AS orders,
  CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS value,
  avg(p.payment_installments) AS avg_installments
FROM dim_payments p JOIN clean_orders o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""")

ROUTE_RISK_SQL = _q("""SELECT s.seller_state, c.customer_state, count(*)::BIGINT AS items,
  avg(f.carrier_transit_days) AS avg_transit_days, avg(f.is_late) AS late_rate,
  avg(r.order_score) AS avg_score
FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id
JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id
LEFT JOIN (SELECT order_id, avg(review_score) AS order_score FROM clean_order_reviews
           GROUP BY order_id) r ON f.order_id = r.order_id
GROUP BY 1, 2""")

PHASE_DURATIONS_BY_SELLER_STATE_SQL = _q("""SELECT seller_state, count(*)::BIGINT AS items,
  avg(seller_processing_days) AS avg_processing_days, avg(carrier_transit_days) AS avg_transit_days
FROM vw_bottleneck_analysis GROUP BY 1""")

PHASE_TARGETS_SQL = _q("""SELECT phase, days, target, days < target AS met FROM (
  SELECT 'seller_processing' AS phase, avg(seller_processing_days) AS days, 3.0::DOUBLE AS target
  FROM vw_bottleneck_analysis
  UNION ALL
  SELECT 'carrier_transit', avg(carrier_transit_days), 7.0::DOUBLE FROM vw_bottleneck_analysis)""")

WATERFALL_DAYS_SQL = _q("""SELECT m.product_category_name_english, s.step,
  CASE s.step WHEN 1 THEN m.p WHEN 2 THEN m.t END AS days
FROM (SELECT product_category_name_english, avg(seller_processing_days) AS p,
             avg(carrier_transit_days) AS t
      FROM vw_bottleneck_analysis GROUP BY 1) m
CROSS JOIN (VALUES (1), (2), (3)) s(step)""")

WATERFALL_CUMULATIVE_SQL = _q("""SELECT product_category_name_english, step,
  coalesce(sum(days) OVER (PARTITION BY product_category_name_english ORDER BY step
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start,
  coalesce(sum(days) OVER (PARTITION BY product_category_name_english ORDER BY step
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + days AS "end"
FROM (SELECT m.product_category_name_english, s.step,
        CASE s.step WHEN 1 THEN m.p WHEN 2 THEN m.t END AS days
      FROM (SELECT product_category_name_english, avg(seller_processing_days) AS p,
                   avg(carrier_transit_days) AS t FROM vw_bottleneck_analysis GROUP BY 1) m
      CROSS JOIN (VALUES (1), (2), (3)) s(step))
WHERE days IS NOT NULL""")

VOLUME_VS_DELIVERY_SQL = _q("""SELECT product_category_name_english, count(*)::BIGINT AS items,
  avg(product_volume_cm3::DOUBLE) FILTER (WHERE product_volume_cm3 > 0) AS avg_volume_cm3,
  avg(product_weight_g::DOUBLE) FILTER (WHERE product_weight_g > 0) AS avg_weight_g,
  avg(actual_delivery_days) AS avg_delivery_days,
  count(*) FILTER (WHERE product_volume_cm3 > 0 AND actual_delivery_days IS NOT NULL)::BIGINT
    AS pairs,
  CASE WHEN stddev_samp(product_volume_cm3::DOUBLE) FILTER (WHERE product_volume_cm3 > 0
            AND actual_delivery_days IS NOT NULL) > 0
        AND stddev_samp(actual_delivery_days::DOUBLE) FILTER (WHERE product_volume_cm3 > 0
            AND actual_delivery_days IS NOT NULL) > 0
       THEN corr(product_volume_cm3::DOUBLE, actual_delivery_days::DOUBLE)
            FILTER (WHERE product_volume_cm3 > 0 AND actual_delivery_days IS NOT NULL) END
    AS volume_days_r
FROM vw_bottleneck_analysis GROUP BY 1""")

NEGATIVE_REVIEW_RATE_SQL = _q("""SELECT seller_state, count(review_score)::BIGINT AS scored,
  count(*) FILTER (WHERE review_score IN (1, 2))::BIGINT AS negative,
  coalesce(count(*) FILTER (WHERE review_score IN (1, 2)) / nullif(count(review_score), 0), 0.0)
    AS rate
FROM vw_customer_sentiment GROUP BY 1""")

LATE_REVIEW_PENALTY_SQL = _q("""SELECT product_category_name_english,
  count(review_score) FILTER (WHERE is_late = 1)::BIGINT AS late_rows,
  count(review_score) FILTER (WHERE is_late = 0)::BIGINT AS on_time_rows,
  avg(review_score) FILTER (WHERE is_late = 1) AS late_score,
  avg(review_score) FILTER (WHERE is_late = 0) AS on_time_score,
  avg(review_score) FILTER (WHERE is_late = 1) - avg(review_score) FILTER (WHERE is_late = 0)
    AS penalty
FROM vw_customer_sentiment GROUP BY 1""")

REVIEW_BY_DELIVERY_VARIANCE_SQL = _q("""SELECT delivery_variance_days, count(*)::BIGINT AS rows,
  count(review_score)::BIGINT AS scored, avg(review_score) AS avg_score
FROM vw_customer_sentiment GROUP BY 1""")

SELLER_RISK_MATRIX_SQL = _q("""SELECT *, CAST(row_number() OVER (ORDER BY avg_score ASC NULLS LAST,
  seller_id, seller_state) AS INTEGER) AS rank FROM (
  SELECT seller_id, seller_state, count(DISTINCT order_id)::BIGINT AS orders,
    avg(review_score) AS avg_score, avg(is_late) AS late_rate,
    coalesce(count(*) FILTER (WHERE review_score IN (1, 2)) / nullif(count(review_score), 0), 0.0)
      AS negative_rate
  FROM vw_customer_sentiment GROUP BY 1, 2) WHERE orders >= 1""")

BOTTLENECK_REVIEW_IMPACT_SQL = _q("""SELECT d.driver,
  count(*) FILTER (WHERE v.x IS NOT NULL AND v.y IS NOT NULL)::BIGINT AS n,
  CASE WHEN stddev_samp(v.x) > 0 AND stddev_samp(v.y) > 0 THEN corr(v.y, v.x) END AS r,
  CASE WHEN var_pop(v.x) > 0 THEN regr_slope(v.y, v.x) END AS slope
FROM (VALUES ('seller_processing_days'), ('carrier_transit_days'), ('product_weight_g'),
             ('product_volume_cm3')) d(driver)
LEFT JOIN (
  SELECT u.driver, u.x, u.y FROM (
    SELECT r.review_score::DOUBLE AS y, f.seller_processing_days::DOUBLE AS sp,
      f.carrier_transit_days::DOUBLE AS ct, p.product_weight_g::DOUBLE AS w,
      p.product_volume_cm3::DOUBLE AS vol
    FROM fact_order_items f JOIN clean_order_reviews r ON f.order_id = r.order_id
    JOIN dim_products p ON f.product_id = p.product_id) j,
  LATERAL (VALUES ('seller_processing_days', j.sp, j.y), ('carrier_transit_days', j.ct, j.y),
    ('product_weight_g', CASE WHEN j.w > 0 THEN j.w END, j.y),
    ('product_volume_cm3', CASE WHEN j.vol > 0 THEN j.vol END, j.y)) u(driver, x, y)
  WHERE u.x IS NOT NULL AND u.y IS NOT NULL) v ON v.driver = d.driver
GROUP BY d.driver""")

REVIEW_FANOUT_AUDIT_SQL = _q("""SELECT r.order_id, f.items, r.reviews,
  coalesce(s.sentiment_rows, 0)::BIGINT AS sentiment_rows, r.distinct_review_ids
FROM (SELECT order_id, count(*)::BIGINT AS reviews,
             count(DISTINCT review_id)::BIGINT AS distinct_review_ids
      FROM clean_order_reviews GROUP BY 1 HAVING count(*) >= 2) r
JOIN (SELECT order_id, count(*)::BIGINT AS items FROM fact_order_items GROUP BY 1) f
  ON r.order_id = f.order_id
LEFT JOIN (SELECT order_id, count(*) AS sentiment_rows FROM vw_customer_sentiment GROUP BY 1) s
  ON r.order_id = s.order_id""")

ZIP_GEOGRAPHY_ORPHANS_SQL = _q("""SELECT party, zip_code_prefix, count(*)::BIGINT AS rows FROM (
  SELECT 'customer' AS party, customer_zip_code_prefix AS zip_code_prefix FROM clean_customers
  UNION ALL SELECT 'seller', seller_zip_code_prefix FROM clean_sellers) z
WHERE zip_code_prefix IS NOT NULL
  AND zip_code_prefix NOT IN (SELECT zip_code_prefix FROM dim_geography
                              WHERE zip_code_prefix IS NOT NULL)
GROUP BY 1, 2""")



# -- estimate accuracy and review responsiveness ------------------------------

VARIANCE_BUCKETS = (("early", None, -1), ("on_the_day", 0, 0), ("late_1_3", 1, 3),
                    ("late_4_7", 4, 7), ("late_over_7", 8, None))


def delivery_estimate_accuracy(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items per purchase month and seller state by how far delivery missed the estimate.

    Buckets of delivery_variance_days: early (< 0), on the day (0), late by
    1-3, 4-7 or more than 7 days, and undelivered (no delivery time).
    """
    v = F.col("delivery_variance_days")
    counts = []
    for name, lo, hi in VARIANCE_BUCKETS:
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        counts.append(F.count_if(cond).alias(name))
    joined = fact.select("seller_id", "order_purchase_timestamp", "delivery_variance_days") \
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
    return joined.groupBy(_month("order_purchase_timestamp").alias("month"), "seller_state").agg(
        F.count(F.lit(1)).alias("items"), *counts, F.count_if(v.isNull()).alias("undelivered"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review creation month: reviews, mean and median hours from creation to answer,
    and reviews answered before they were created (negative hours)."""
    from orderlens.operators.quantiles import exact_quantiles
    seconds = (F.unix_micros(F.col("review_answer_timestamp").cast("timestamp"))
               - F.unix_micros(F.col("review_creation_date").cast("timestamp"))) / 3.6e9
    timed = (reviews.select(_month("review_creation_date").alias("month"),
                            seconds.alias("hours"))
             .filter(F.col("hours").isNotNull()))
    summary = timed.groupBy("month").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg("hours").alias("avg_hours"),
                                         F.count_if(F.col("hours") < 0)
                                         .alias("answered_before_created"))
    median = exact_quantiles(timed.filter(F.col("month").isNotNull()), ["month"], "hours",
                             (0.5,))
    return (summary.join(median, summary["month"].eqNullSafe(median["month"]), "left")
            .select(summary["month"], "reviews", "avg_hours",
                    F.col("p50").alias("median_hours"), "answered_before_created"))


DELIVERY_ESTIMATE_ACCURACY_SQL = _q(f"""SELECT {PURCHASE_MONTH.replace('order_purchase_timestamp',
  'f.order_purchase_timestamp')} AS month, s.seller_state, count(*)::BIGINT AS items,
  count(*) FILTER (WHERE delivery_variance_days < 0)::BIGINT AS early,
  count(*) FILTER (WHERE delivery_variance_days = 0)::BIGINT AS on_the_day,
  count(*) FILTER (WHERE delivery_variance_days BETWEEN 1 AND 3)::BIGINT AS late_1_3,
  count(*) FILTER (WHERE delivery_variance_days BETWEEN 4 AND 7)::BIGINT AS late_4_7,
  count(*) FILTER (WHERE delivery_variance_days >= 8)::BIGINT AS late_over_7,
  count(*) FILTER (WHERE delivery_variance_days IS NULL)::BIGINT AS undelivered
FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id GROUP BY 1, 2""")

REVIEW_RESPONSE_TIME_SQL = _q("""SELECT month, count(*)::BIGINT AS reviews, avg(hours) AS avg_hours,
  CASE WHEN month IS NULL THEN NULL ELSE quantile_cont(hours, 0.5) END AS median_hours,
  count(*) FILTER (WHERE hours < 0)::BIGINT AS answered_before_created
FROM (SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month,
        (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 AS hours
      FROM clean_order_reviews)
WHERE hours IS NOT NULL GROUP BY 1""")


def payment_item_mismatch(items: DataFrame, payments: DataFrame,
                          tolerance: str = "0.01") -> DataFrame:
    """Orders whose payment total differs from their item total by more than ``tolerance``.

    Both sides are first reduced to one total per order (partial sums per
    task), so the outer join meets one row per order from each side; an
    order missing on one side counts that side as 0.
    """
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast(REVENUE).alias("item_total"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(REVENUE)
                                            .alias("payment_total"))
    joined = item_totals.join(paid, "order_id", "full_outer").select(
        "order_id", F.coalesce("item_total", F.lit(0).cast(REVENUE)).alias("item_total"),
        F.coalesce("payment_total", F.lit(0).cast(REVENUE)).alias("payment_total"))
    diff = (F.col("payment_total") - F.col("item_total")).cast(REVENUE)
    return (joined.withColumn("difference", diff)
            .filter(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(20,2)")))


PAYMENT_ITEM_MISMATCH_SQL = _q("""SELECT order_id, item_total, payment_total,
  CAST(payment_total - item_total AS DECIMAL(20,2)) AS difference FROM (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
    coalesce(i.item_total, 0)::DECIMAL(20,2) AS item_total,
    coalesce(p.payment_total, 0)::DECIMAL(20,2) AS payment_total
  FROM (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS item_total
        FROM clean_order_items GROUP BY 1) i
  FULL OUTER JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_total
                   FROM clean_order_payments GROUP BY 1) p
  ON i.order_id = p.order_id)
WHERE abs(payment_total - item_total) > 0.01""")
