"""Chance that a new order will arrive late, from what is known at purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.delivery import with_delivery_metrics

FEATURES = ("promised_days", "items", "value", "freight", "weight", "other_state")

# Orders due so shortly before the cutoff may still be on their way.
SETTLING_DAYS = 14


def purchase_features(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """Orders with what is fixed at purchase; an order without items has zeros."""
    homes = customers.groupBy("customer_id").agg(F.min("customer_state").alias("home"))
    weights = products.groupBy("product_id").agg(F.max("product_weight_g").cast("double").alias("grams"))
    origins = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("origin"))
    baskets = (items.join(weights, "product_id", "left").join(origins, "seller_id", "left")
               .groupBy("order_id").agg(
                   F.count(F.lit(1)).cast("double").alias("items"), F.sum("price").cast("double").alias("price"),
                   F.sum("freight_value").cast("double").alias("freight"), F.sum("grams").alias("grams"),
                   F.min("origin").alias("origin")))
    promised = F.unix_seconds(F.col("order_estimated_delivery_date").cast("timestamp")) - F.unix_seconds(
        F.col("order_purchase_timestamp").cast("timestamp"))
    known = {"promised_days": promised / 86_400, "items": F.col("items"), "value": F.log1p(F.greatest("price", F.lit(0))),
             "freight": F.log1p(F.greatest("freight", F.lit(0))), "weight": F.log1p(F.greatest("grams", F.lit(0))),
             "other_state": (F.col("home") != F.col("origin")).cast("double")}
    joined = orders.join(homes, "customer_id", "left").join(baskets, "order_id", "left")
    return joined.select(*[orders[name] for name in orders.columns],
                         *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in known.items()])


def late_delivery_forecast(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                           sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Score every order purchased from ``cutoff`` on: (order_id, late_probability).

    A logistic regression learns from orders that were due before the cutoff,
    with deliveries as they were known then.  An order without an estimated date
    can't be late and scores 0.  When no past order was late, or all were,
    every order scores that share; without past orders it is 0.
    """
    bought, due = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    described = purchase_features(orders, items, customers, products, sellers)
    delivered = F.col("order_delivered_customer_date")
    past = with_delivery_metrics(
        described.where((bought < F.lit(cutoff)) & (due < F.lit(cutoff - dt.timedelta(days=SETTLING_DAYS))))
        .withColumn("order_delivered_customer_date", F.when(delivered < F.lit(cutoff), delivered))
    ).select(F.col("is_late").cast("double").alias("label"), *FEATURES)
    new = described.where(bought >= F.lit(cutoff)).select("order_id", due.isNotNull().alias("promised"), *FEATURES)
    share = past.agg(F.avg("label")).first()[0] or 0.0
    chance = F.lit(share)
    if 0.0 < share < 1.0:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
        model = LogisticRegression(regParam=1e-3).fit(vectors)
        score = F.lit(model.intercept)
        for name, weight in zip(FEATURES, model.coefficients):
            score += F.col(name) * float(weight)
        chance = 1 / (1 + F.exp(-score))
    return new.select("order_id", F.when(F.col("promised"), chance).otherwise(0.0).alias("late_probability"))
