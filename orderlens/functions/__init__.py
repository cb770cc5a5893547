"""Column expressions shared by the cleaning rules, builders and measures.

Each Spark expression has a twin ``*_sql`` helper that writes the same rule as
DuckDB SQL text; the DuckDB queries the tests compare against are built from them.
"""

from orderlens.functions.durations import (actual_delivery_days, carrier_transit_days,
                                           date_key, delivery_variance_days, is_late,
                                           order_status_label, seller_processing_days,
                                           whole_days)
from orderlens.functions.parse import (number_or_zero, parse_number, parse_timestamp,
                                       to_money)
from orderlens.functions.text import category_or_unknown, strip_ws, zip_prefix

__all__ = [
    "actual_delivery_days", "carrier_transit_days", "category_or_unknown", "date_key",
    "delivery_variance_days", "is_late", "number_or_zero", "order_status_label",
    "parse_number", "parse_timestamp", "seller_processing_days", "strip_ws",
    "to_money", "whole_days", "zip_prefix",
]
