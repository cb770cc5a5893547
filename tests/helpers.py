"""Comparison helpers for result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_sort_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows != {len(e)} rows"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)), \
            f"{context}: {ra} != {re_}"
