"""Where people lived when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CLEAN_CTES

PLACE = ("customer_zip_code_prefix", "customer_city", "customer_state")


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per stay: a longest run of a person's orders with one zip prefix.

    A stay is valid from its first order until the person's next stay begins.
    City and state are those of its first order.
    """
    placed = (orders.where("order_purchase_timestamp IS NOT NULL")
              .select("customer_id", "order_id", F.col("order_purchase_timestamp").alias("valid_from"))
              .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id", *PLACE),
                    "customer_id"))
    by_time = Window.partitionBy("customer_unique_id").orderBy("valid_from", "order_id", *PLACE)
    zip_code = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(by_time) == 1) | ~zip_code.eqNullSafe(F.lag(zip_code).over(by_time))
    stays = (placed.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(by_time).cast("int"))
             .groupBy("customer_unique_id", "stay")
             .agg(F.min(F.struct("valid_from", "order_id", *PLACE)).alias("first"), F.count(F.lit(1)).alias("orders")))
    next_stay = Window.partitionBy("customer_unique_id").orderBy("stay")
    return stays.select("customer_unique_id", "stay", *[F.col(f"first.{name}") for name in PLACE], "first.valid_from",
                        F.lead("first.valid_from").over(next_stay).alias("valid_to"), "orders")


CUSTOMER_ADDRESS_HISTORY_SQL = f"""WITH {CLEAN_CTES},
placed AS (SELECT customer_unique_id AS person, customer_zip_code_prefix AS zip, customer_city AS city,
             customer_state AS state,
             order_purchase_timestamp AS bought, order_id,
             row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id,
               customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS place
           FROM clean_orders JOIN clean_customers USING (customer_id)
           WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
starts AS (SELECT b.* FROM placed b LEFT JOIN placed a ON a.person = b.person AND a.place = b.place - 1
           WHERE a.place IS NULL OR a.zip IS DISTINCT FROM b.zip),
stays AS (SELECT *, lead(bought) OVER w AS valid_to, lead(place) OVER w AS next_place, row_number() OVER w AS stay
          FROM starts WINDOW w AS (PARTITION BY person ORDER BY place))
SELECT person AS customer_unique_id, stay::INTEGER AS stay, zip AS customer_zip_code_prefix, city AS customer_city,
  state AS customer_state, bought AS valid_from, valid_to,
  (coalesce(next_place, (SELECT max(place) + 1 FROM placed p WHERE p.person = stays.person)) - place)::BIGINT AS orders
FROM stays"""
