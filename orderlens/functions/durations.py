"""Fulfilment durations and flags derived from the order milestones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
CANCELED = "canceled"
# Labels given to the two anomalous status flows.
STATUS_MISMATCH = "Status Mismatch (Anomalous Delivery)"
CANCELED_BUT_DELIVERED = "Canceled but Delivered (Anomalous Flow)"


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    23:00 to 01:00 the next day is 0 and minus 36 hours is -1; this is not a
    count of midnights crossed.
    """
    return F.extract(F.lit("DAY"), end - start).cast("int")


def date_key(ts: Column) -> Column:
    """Integer yyyymmdd of a timestamp or date."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def order_status_label(status: Column, delivered: Column) -> Column:
    """Status with the two anomalous flows relabelled."""
    return (F.when((status == DELIVERED) & delivered.isNull(), F.lit(STATUS_MISMATCH))
            .when((status == CANCELED) & delivered.isNotNull(), F.lit(CANCELED_BUT_DELIVERED))
            .otherwise(status))


def seller_processing_days(approved: Column, carrier: Column) -> Column:
    """Approval to carrier hand-off; null when missing or out of order."""
    return F.when(carrier >= approved, whole_days(approved, carrier))


def carrier_transit_days(carrier: Column, delivered: Column) -> Column:
    """Carrier hand-off to delivery; null when missing or out of order."""
    return F.when(delivered >= carrier, whole_days(carrier, delivered))


def actual_delivery_days(status: Column, purchased: Column, delivered: Column) -> Column:
    """Purchase to delivery for delivered orders only (may be negative)."""
    return F.when(status == DELIVERED, whole_days(purchased, delivered))


def delivery_variance_days(estimated: Column, delivered: Column) -> Column:
    """Signed days from the estimate to delivery, any status; negative is early."""
    return whole_days(estimated, delivered)


def is_late(variance: Column) -> Column:
    """1 when delivered at least a whole day past the estimate, else 0."""
    return F.when(variance > 0, F.lit(1)).otherwise(F.lit(0))


def whole_days_sql(start: str, end: str) -> str:
    return f"CAST(trunc((epoch({end}) - epoch({start})) / 86400.0) AS INTEGER)"


def date_key_sql(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"
