"""Integrity constraints of the warehouse, expressed as queries returning violations.

Parquet tables enforce neither keys nor NOT NULL, so each constraint is a
job.  A clean warehouse gives zero violation rows (or zero counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from orderlens.operators.profiling import _rows_of, _union
from orderlens.schemas import (DECIMAL_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS,
                               STRING_LIMITS)

# decimal(10,2) holds absolute values below 10^8 after rounding to cents.
DECIMAL_LIMIT = 100_000_000


def key_text(keys: tuple[str, ...]):
    """Key parts as text joined by '|', null written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_keys(tables: dict[str, DataFrame],
                       keys: dict[str, tuple[str, ...]] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by more than one row, or with a null part."""
    parts = []
    for name, df in tables.items():
        k = keys[name]
        any_null = F.lit(False)
        for c in k:
            any_null = any_null | F.col(c).isNull()
        counted = df.groupBy(*k).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.filter((F.col("n") > 1) | any_null)
                     .select(F.lit(name).alias("table_name"), key_text(k).alias("key_value"),
                             "n"))
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame],
                   required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """Null count of every required column (always reported, 0 when clean)."""
    parts = []
    for name, cols in required.items():
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                 for i, c in enumerate(cols)])
        parts.append(agg.select(_rows_of([
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])))
    return _union(parts)


def _does_not_fit(df: DataFrame, name: str):
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, DecimalType):
        return F.abs(F.round(c, 2)) >= DECIMAL_LIMIT
    if isinstance(dtype, NumericType):
        d = c.cast("double")
        return F.isnan(d) | (F.abs(F.round(d, 2)) >= DECIMAL_LIMIT)
    return c.isNotNull() & c.try_cast(DecimalType(10, 2)).isNull()


def misfits(name: str, df: DataFrame, limits: dict[str, tuple[tuple[str, int], ...]] = STRING_LIMITS,
            decimals: dict[str, tuple[str, ...]] = DECIMAL_COLUMNS) -> dict[str, Column]:
    """For each limited column of a table, the count of values that don't fit its declared type."""
    long = {c: F.count_if(F.length(c) > n) for c, n in limits.get(name, ())}
    return long | {c: F.count_if(_does_not_fit(df, c)) for c in decimals.get(name, ())}


def check_column_types(tables: dict[str, DataFrame],
                       limits: dict[str, tuple[tuple[str, int], ...]] = STRING_LIMITS,
                       decimals: dict[str, tuple[str, ...]] = DECIMAL_COLUMNS) -> DataFrame:
    """Values longer than the declared length, or money/measures that overflow decimal(10,2).

    ``tables`` holds the warehouse before its final typing.  One row per
    limited column, always present.
    """
    parts = []
    for name in limits.keys() | decimals.keys():
        checks = misfits(name, tables[name], limits, decimals)
        agg = tables[name].agg(*[expr.alias(f"_v{i}") for i, expr in enumerate(checks.values())])
        parts.append(agg.select(_rows_of([
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_v{i}").alias("violations")) for i, c in enumerate(checks)])))
    return _union(parts)


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame],
                       references=FOREIGN_KEYS) -> DataFrame:
    """Fact key values with no row in their dimension, and the fact rows holding them.

    All keys are unfolded from one reading of the fact and counted first, so
    only distinct values meet the dimensions.
    """
    keys = [F.struct(F.lit(fk).alias("fk_name"), F.col(col).cast("string").alias("key_value"))
            for fk, col, _, _ in references]
    held = (fact.select(_rows_of(keys)).filter("key_value IS NOT NULL")
            .groupBy("fk_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    known = _union([dims[dim].select(F.lit(fk).alias("fk_name"), F.col(dim_col).cast("string").alias("key_value"))
                    for fk, _, dim, dim_col in references])
    return held.join(known, ["fk_name", "key_value"], "left_anti").select("fk_name", "key_value", "rows")


# ---------------------------------------------------------------------------
# DuckDB text of the checks over the warehouse CTEs.

def _sql_checks():
    from orderlens.operators.warehouse import WAREHOUSE_CTES
    pk = "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, concat_ws('|', "
        + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
        + f") AS key_value, count(*)::BIGINT AS n FROM {t} GROUP BY "
        + ", ".join(keys) + " HAVING count(*) > 1 OR "
        + " OR ".join(f"{k} IS NULL" for k in keys)
        for t, keys in PRIMARY_KEYS.items())
    nn = "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls FROM {t}"
        for t, cols in REQUIRED_COLUMNS.items() for c in cols)
    # The warehouse before its final typing: raw weight and volume, unrounded totals.
    untyped = """,
dim_products_untyped AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown')
           AS product_category_name_english, p.product_weight_g,
         p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
  FROM clean_products p LEFT JOIN clean_category_translation t
    ON p.product_category_name = t.product_category_name),
fact_untyped AS (
  SELECT f.* REPLACE (f.price + f.freight_value AS total_item_value) FROM fact_order_items f)"""
    source = {"dim_products": "dim_products_untyped", "fact_order_items": "fact_untyped"}
    ct_parts = []
    for t in sorted(STRING_LIMITS.keys() | DECIMAL_COLUMNS.keys()):
        for c, n in STRING_LIMITS.get(t, ()):
            ct_parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                            f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT AS violations "
                            f"FROM {source.get(t, t)}")
        for c in DECIMAL_COLUMNS.get(t, ()):
            ct_parts.append(f"SELECT '{t}', '{c}', count(*) FILTER (WHERE "
                            f"abs(round(CAST({c} AS DOUBLE), 2)) >= {DECIMAL_LIMIT})::BIGINT "
                            f"FROM {source.get(t, t)}")
    fk = "\nUNION ALL ".join(
        f"SELECT '{name}' AS fk_name, CAST(f.{col} AS VARCHAR) AS key_value, count(*)::BIGINT "
        f"AS rows FROM fact_order_items f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN "
        f"(SELECT {dcol} FROM {dim} WHERE {dcol} IS NOT NULL) GROUP BY f.{col}"
        for name, col, dim, dcol in FOREIGN_KEYS)
    ct = "\nUNION ALL ".join(ct_parts)
    return pk, nn, untyped, ct, fk


_PK, _NN, _UNTYPED, _CT, _FK = _sql_checks()

# Check bodies over the warehouse CTEs, for queries that combine them.
CHECK_CTES = (f",\n{_UNTYPED[2:]},\npk_violations AS ({_PK}),\nnull_counts AS ({_NN}),"
              f"\ntype_violations AS ({_CT}),\nfk_orphans AS ({_FK})")


def _with_warehouse(body: str) -> str:
    from orderlens.operators.warehouse import WAREHOUSE_CTES
    return f"WITH {WAREHOUSE_CTES}\n{body}"


CHECK_PRIMARY_KEYS_SQL = _with_warehouse(_PK)
CHECK_NOT_NULL_SQL = _with_warehouse(_NN)
CHECK_COLUMN_TYPES_SQL = _with_warehouse(f"{_UNTYPED}\n{_CT}")
CHECK_FOREIGN_KEYS_SQL = _with_warehouse(_FK)
