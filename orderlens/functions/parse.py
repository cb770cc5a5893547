"""Parsing rules for text timestamps, text numbers and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.text import strip_ws, strip_ws_sql

# 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' or 'THH:MM:SS' and a fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

MONEY = DecimalType(10, 2)
# Holds amounts that a check still has to find too large.
WIDE_MONEY = DecimalType(30, 2)


def _text(c: Column | str, trimmed: bool) -> Column:
    if trimmed:
        return F.col(c) if isinstance(c, str) else c
    return strip_ws(c)


def parse_timestamp(c: Column | str, trimmed: bool = False) -> Column:
    """Zone-less timestamp from trimmed text; anything but a real date and time is null."""
    text = _text(c, trimmed)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(c: Column | str, trimmed: bool = False) -> Column:
    """Double from trimmed text holding a finite decimal number, else null."""
    text = _text(c, trimmed)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def number_or_zero(c: Column | str, trimmed: bool = False) -> Column:
    """Like ``parse_number`` but missing or bad values become 0."""
    return F.coalesce(parse_number(c, trimmed), F.lit(0.0))


def to_money(c: Column | str) -> Column:
    """Two-decimal value, rounded half away from zero; null if it does not fit."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def amount(name: str, money: DecimalType = MONEY) -> Column:
    """Like ``to_money`` for a column, but an amount too large for ``money`` is an error that names it."""
    col, value = F.col(name), F.col(name).try_cast(money)
    lost = value.isNull() & col.isNotNull() & ~F.isnan(col.cast("double"))
    message = F.concat(F.lit(f"{name} doesn't fit {money.simpleString()}: "), col.cast("string"))
    return F.when(lost, F.raise_error(message)).otherwise(value)


def parse_timestamp_sql(expr: str) -> str:
    text = strip_ws_sql(expr)
    return (f"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN[1:-1]}') "
            f"THEN try_cast({text} AS TIMESTAMP) END")


def parse_number_sql(expr: str) -> str:
    text = strip_ws_sql(expr)
    return (f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN[1:-1]}') "
            f"AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END")


def number_or_zero_sql(expr: str) -> str:
    return f"coalesce({parse_number_sql(expr)}, 0.0)"


def to_money_sql(expr: str) -> str:
    # Round the shortest decimal text of the double, as Spark does.
    return f"try_cast(round(try_cast(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"
