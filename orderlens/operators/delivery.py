"""Order-grain delivery metrics: anomaly labels, phase durations and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.durations import (CANCELED_BUT_DELIVERED, STATUS_MISMATCH,
                                           actual_delivery_days, carrier_transit_days,
                                           delivery_variance_days, is_late, order_status_label,
                                           seller_processing_days, whole_days_sql)
from orderlens.operators.cleaning import CLEAN_CTES

METRIC_COLUMNS = ("clean_order_status", "seller_processing_days", "carrier_transit_days",
                  "actual_delivery_days", "delivery_variance_days", "is_late")


def delivery_metric_columns() -> dict[str, Column]:
    """The status label, the four day measures and the late flag of a cleaned order row."""
    status = F.col("order_status")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    variance = delivery_variance_days(F.col("order_estimated_delivery_date"), delivered)
    return {
        "clean_order_status": order_status_label(status, delivered),
        "seller_processing_days": seller_processing_days(approved, carrier),
        "carrier_transit_days": carrier_transit_days(carrier, delivered),
        "actual_delivery_days": actual_delivery_days(status, F.col("order_purchase_timestamp"),
                                                     delivered),
        "delivery_variance_days": variance,
        "is_late": is_late(variance),
    }


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the status label, the four day measures and the late flag to cleaned orders."""
    return orders.withColumns(delivery_metric_columns())


def order_delivery_metrics(orders: DataFrame) -> DataFrame:
    """One row per cleaned order with its anomaly label, durations and late flag."""
    metrics = delivery_metric_columns()
    return orders.select("order_id", *[metrics[c].alias(c) for c in METRIC_COLUMNS])


def status_anomaly_counts(metrics: DataFrame) -> DataFrame:
    """Orders delivered without a delivery time and orders canceled yet delivered.

    Both anomalies are always reported, with 0 when absent.
    """
    counts = metrics.agg(
        F.count_if(F.col("clean_order_status") == STATUS_MISMATCH).alias("mismatch"),
        F.count_if(F.col("clean_order_status") == CANCELED_BUT_DELIVERED).alias("canceled"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit(STATUS_MISMATCH).alias("anomaly"), F.col("mismatch").alias("n")),
        F.struct(F.lit(CANCELED_BUT_DELIVERED).alias("anomaly"), F.col("canceled").alias("n")))))


def _metrics_sql() -> str:
    days = whole_days_sql
    return f"""SELECT o.*,
  CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL
       THEN '{STATUS_MISMATCH}'
       WHEN order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL
       THEN '{CANCELED_BUT_DELIVERED}' ELSE order_status END AS clean_order_status,
  CASE WHEN order_delivered_carrier_date >= order_approved_at
       THEN {days('order_approved_at', 'order_delivered_carrier_date')} END AS seller_processing_days,
  CASE WHEN order_delivered_customer_date >= order_delivered_carrier_date
       THEN {days('order_delivered_carrier_date', 'order_delivered_customer_date')} END
       AS carrier_transit_days,
  CASE WHEN order_status = 'delivered'
       THEN {days('order_purchase_timestamp', 'order_delivered_customer_date')} END
       AS actual_delivery_days,
  {days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS delivery_variance_days,
  CASE WHEN {days('order_estimated_delivery_date', 'order_delivered_customer_date')} > 0
       THEN 1 ELSE 0 END AS is_late
FROM clean_orders o"""


ORDER_METRICS_CTES = CLEAN_CTES + f",\norder_metrics AS ({_metrics_sql()})"

ORDER_DELIVERY_METRICS_SQL = f"""WITH {ORDER_METRICS_CTES}
SELECT order_id, clean_order_status, seller_processing_days, carrier_transit_days,
       actual_delivery_days, delivery_variance_days, is_late FROM order_metrics"""

STATUS_ANOMALY_COUNTS_SQL = f"""WITH {ORDER_METRICS_CTES}
SELECT a.anomaly, count(m.clean_order_status)::BIGINT AS n
FROM (VALUES ('{STATUS_MISMATCH}'), ('{CANCELED_BUT_DELIVERED}')) a(anomaly)
LEFT JOIN order_metrics m ON m.clean_order_status = a.anomaly
GROUP BY a.anomaly"""
