"""Profiling of raw tables: schemas, nulls, duplicates, distributions and anomalies.

Each profile scans a table once with one aggregation of many columns and
then turns the single result row into one row per column, so the work is a
partial aggregation per task and a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from orderlens.functions.durations import CANCELED, DELIVERED
from orderlens.functions.parse import parse_number, parse_timestamp
from orderlens.functions.text import strip_ws
from orderlens.operators.cleaning import ORDER_TIMESTAMPS
from orderlens.operators.quantiles import (approx_quantiles, counted_values, exact_quantiles,
                                          moments_from_counts)
from orderlens.operators.ranking import rank_rows
from orderlens.schemas import PHYSICAL_MEASURES, PRODUCT_MEASURES

QUARTILES = (0.25, 0.5, 0.75)


def _rows_of(pairs: list[Column]) -> Column:
    return F.inline(F.array(*pairs))


def preview_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by a key (a distributed top-k, not a file-order head)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def schema_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, non-null count and row count of every column of every table."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
        parts.append(agg.select(_rows_of([
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_c{i}").alias("non_null"), F.col("_rows").alias("rows"))
            for i, f in enumerate(fields)])))
    return _union(parts)


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null (or NaN) count and missing rate of every column; blank text is not missing."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
        parts.append(agg.select(_rows_of([
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_m{i}").alias("nulls"),
                     F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows")).alias("rate"))
            for i, c in enumerate(cols)])))
    return _union(parts)


def duplicate_key_count(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows beyond the first per key value, null counting as one value."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra_rows"))
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                             F.col("extra_rows").cast("bigint")))
    return _union(parts)


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and exact repeated rows of each table (nulls equal, NaN equal to NaN)."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                                 F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra"))
                     .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                             F.col("extra").cast("bigint").alias("extra_rows")))
    return _union(parts)


def value_counts(columns: dict[str, Column], source: dict[str, DataFrame]) -> DataFrame:
    """Frequency of each non-null value of each column, ranked most frequent first.

    ``columns`` maps an output column name to an expression over the
    DataFrame of the same key in ``source``.
    """
    parts = [source[name].select(F.lit(name).alias("column_name"), expr.alias("value"))
             for name, expr in columns.items()]
    counted = (_union(parts).filter(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return rank_rows(counted, [F.col("n").desc(), F.col("value").asc()], "rank",
                     partition_by=("column_name",))


def daily_order_volume(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Orders per purchase date; orders without a parsed purchase time are left out."""
    return (orders.select(F.to_date(ts).alias("purchase_date"))
            .filter(F.col("purchase_date").isNotNull())
            .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders")))


def date_gaps(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Days without orders between the first and last purchase date, both included.

    The generated span holds one row per calendar day, so it is bounded by the
    data's date range, not its row count.
    """
    days = daily_order_volume(orders, ts).select("purchase_date")
    span = days.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    every = (span.filter(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("gap_date")))
    return every.join(days, every["gap_date"] == days["purchase_date"], "left_anti")


CROSSTAB_COLUMNS = ("order_delivered_carrier_date", "order_delivered_customer_date")


def status_null_crosstab(orders: DataFrame, columns: tuple[str, ...] = CROSSTAB_COLUMNS
                         ) -> DataFrame:
    """Per order status and timestamp column: rows with and without the timestamp."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_p{i}"), F.count_if(F.col(c).isNull()).alias(f"_m{i}")]
    per_status = orders.groupBy("order_status").agg(*aggs)
    return per_status.select("order_status", _rows_of([
        F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present"),
                 F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)]))


def chronology_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows whose later event precedes the earlier one; rows with a null pass."""
    return df.filter(F.col(later) < F.col(earlier))


def rows_missing_value(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def short_zip_audit(tables: dict[str, tuple[DataFrame, str]], width: int = 5) -> DataFrame:
    """Zip prefixes that lost leading zeros: non-null text before '.' shorter than ``width``."""
    parts = []
    for name, (df, col) in tables.items():
        head = F.substring_index(strip_ws(col), ".", 1)
        parts.append(df.agg(F.count_if(head.isNotNull() & (F.length(head) < width)).alias("short"),
                            F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "short", "rows"))
    return _union(parts)


# -- numeric summaries --------------------------------------------------------

def numeric_values(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Long (table_name, column_name, value) rows of the given columns.

    Text columns are read as numbers.  Null and NaN values are left out.
    """
    parts = []
    for name, wanted in columns.items():
        kinds = {f.name: f.dataType for f in tables[name].schema.fields}
        parts.append(tables[name].select(_rows_of([
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     (parse_number(c) if isinstance(kinds[c], StringType)
                      else F.col(c).cast("double")).alias("value")) for c in wanted])))
    values = _union(parts)
    return values.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def describe_numeric(spark: SparkSession, tables: dict[str, DataFrame],
                     columns: dict[str, tuple[str, ...]], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each given column."""
    values = numeric_values(tables, columns)
    keys = ["table_name", "column_name"]
    if exact:
        # One scan of the input: everything else reads the compact counts.
        freq = counted_values(values, keys, "value")
        moments = moments_from_counts(freq, keys, "value")
        qs = exact_quantiles(freq, keys, "value", QUARTILES, counted=True)
    else:
        moments = values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
            F.max("value").alias("max"))
        qs = approx_quantiles(values, keys, "value", QUARTILES)
    every = spark.createDataFrame([(name, c) for name, wanted in columns.items() for c in wanted],
                                  "table_name string, column_name string")
    return (every.join(moments, keys, "left").join(qs, keys, "left")
            .select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "stddev", "min", F.col("p25"), F.col("p50"), F.col("p75"), "max"))


def measure_values(products: DataFrame, measures: tuple[str, ...] = PHYSICAL_MEASURES
                   ) -> DataFrame:
    """Long (product_id, column_name, value) rows of raw measures that read as numbers."""
    return (products.select("product_id", _rows_of([
        F.struct(F.lit(c).alias("column_name"), parse_number(c).alias("value"))
        for c in measures]))
        .filter(F.col("value").isNotNull()))


def iqr_bounds(spark: SparkSession, products: DataFrame,
               measures: tuple[str, ...] = PHYSICAL_MEASURES, k: float = 1.5,
               exact: bool = True) -> DataFrame:
    """Quartiles, IQR and outlier fences of each measure (before any zero-filling)."""
    values = measure_values(products, measures)
    quantile = exact_quantiles if exact else approx_quantiles
    qs = quantile(values, ["column_name"], "value", (0.25, 0.75))
    every = spark.createDataFrame([(c,) for c in measures], "column_name string")
    iqr = F.col("p75") - F.col("p25")
    return (every.join(qs, "column_name", "left")
            .select("column_name", "p25", "p75", iqr.alias("iqr"),
                    (F.col("p25") - F.lit(k) * iqr).alias("lower"),
                    (F.col("p75") + F.lit(k) * iqr).alias("upper")))


def iqr_outliers(spark: SparkSession, products: DataFrame,
                 measures: tuple[str, ...] = PHYSICAL_MEASURES, k: float = 1.5) -> DataFrame:
    """Each measure value strictly outside its fences, with the product id."""
    bounds = iqr_bounds(spark, products, measures, k)
    # One fence row per measure column.
    values = measure_values(products, measures).join(F.broadcast(bounds), "column_name")
    return (values.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
            .select("product_id", "column_name", "value"))


# -- quality audit ------------------------------------------------------------

def quality_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """The fixed list of data-quality findings behind the cleaning rules, 0 when clean.

    Each table is read once: its rows are counted by key first, so that repeated
    keys and all other findings come from one aggregate.
    """
    def audit(table: str, key: str | None = None, repeated: str | None = None, **findings: Column) -> DataFrame:
        """(finding, table_name, n): rows beyond the first of each key, and how often each finding occurs."""
        counts = [F.sum(F.coalesce(found.cast("long"), F.lit(0))).alias(name) for name, found in findings.items()]
        rows = raw[table]
        if key:
            by_key = rows.groupBy(key).agg((F.count(F.lit(1)) - 1).alias(repeated), *counts)
            counts = [F.sum(name).alias(name) for name in (repeated, *findings)]
            rows = by_key
        names = [repeated, *findings] if key else list(findings)
        return rows.agg(*counts).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("finding"), F.lit(table).alias("table_name"),
                     F.coalesce(name, F.lit(0)).cast("bigint").alias("n")) for name in names])))

    def short(column: str) -> Column:
        return F.length(F.substring_index(strip_ws(column), ".", 1)) < 5

    status = strip_ws("order_status")
    delivered = parse_timestamp("order_delivered_customer_date")
    unparsable = sum(((F.col(c).isNotNull() & parse_timestamp(c).isNull()).cast("int") for c in ORDER_TIMESTAMPS), F.lit(0))
    category = strip_ws("product_category_name")
    return _union([
        audit("raw_customers", "customer_id", "duplicate_customer_id", short_customer_zip=short("customer_zip_code_prefix")),
        audit("raw_orders", "order_id", "duplicate_order_id",
              delivered_without_time=(status == DELIVERED) & delivered.isNull(),
              canceled_but_delivered=(status == CANCELED) & delivered.isNotNull(), unparsable_order_timestamp=unparsable),
        audit("raw_products", "product_id", "duplicate_product_id",
              product_without_category=category.isNull() | (category == "nan"),
              product_without_weight=F.col("product_weight_g").isNull()),
        audit("raw_sellers", "seller_id", "duplicate_seller_id", short_seller_zip=short("seller_zip_code_prefix")),
        audit("raw_order_reviews",
              review_answered_before_created=parse_timestamp("review_answer_timestamp") < parse_timestamp("review_creation_date"),
              review_title_missing=F.col("review_comment_title").isNull(),
              review_message_missing=F.col("review_comment_message").isNull()),
        audit("raw_geolocation", short_geolocation_zip=short("geolocation_zip_code_prefix")),
    ])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns that measure something; ids and line numbers are left out.
NUMERIC_COLUMNS = {
    "raw_order_items": ("price", "freight_value"),
    "raw_order_payments": ("payment_sequential", "payment_installments", "payment_value"),
    "raw_order_reviews": ("review_score",),
    "raw_geolocation": ("geolocation_lat", "geolocation_lng"),
    "raw_products": PRODUCT_MEASURES,
}


# ---------------------------------------------------------------------------
# DuckDB text of the profiles, over views named like the raw tables.

def _sql_type(dtype) -> str:
    return dtype.simpleString()


def _schema_profile_sql() -> str:
    from orderlens.schemas import RAW_SCHEMAS
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"'{_sql_type(f.dataType)}' AS data_type, count({f.name})::BIGINT AS "
                         f"non_null, count(*)::BIGINT AS rows FROM {table}")
    return "\nUNION ALL ".join(parts)


def _null_profile_sql() -> str:
    from orderlens.schemas import RAW_SCHEMAS
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            cond = (f"{f.name} IS NULL OR isnan({f.name})" if isinstance(f.dataType, DoubleType)
                    else f"{f.name} IS NULL")
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {cond})::BIGINT AS nulls, "
                         f"count(*) FILTER (WHERE {cond}) / nullif(count(*), 0) AS rate "
                         f"FROM {table}")
    return "\nUNION ALL ".join(parts)


def _describe_sql() -> str:
    from orderlens.functions.parse import parse_number_sql
    from orderlens.schemas import RAW_SCHEMAS
    parts = []
    for table, columns in NUMERIC_COLUMNS.items():
        for name in columns:
            text = isinstance(RAW_SCHEMAS[table][name].dataType, StringType)
            expr = parse_number_sql(name) if text else f"CAST({name} AS DOUBLE)"
            parts.append(f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
  count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM (SELECT {expr} AS v FROM {table}) WHERE v IS NULL OR NOT isnan(v)""")
    return "\nUNION ALL ".join(parts)


def _measure_values_sql() -> str:
    from orderlens.functions.parse import parse_number_sql
    return "\nUNION ALL ".join(
        f"SELECT product_id, '{c}' AS column_name, {parse_number_sql(c)} AS value FROM raw_products"
        for c in PHYSICAL_MEASURES)


def _iqr_sql(k: float = 1.5) -> str:
    names = ", ".join(f"('{c}')" for c in PHYSICAL_MEASURES)
    return f"""bounds AS (
  SELECT m.column_name, q.p25, q.p75, q.p75 - q.p25 AS iqr,
    q.p25 - {k} * (q.p75 - q.p25) AS lower, q.p75 + {k} * (q.p75 - q.p25) AS upper
  FROM (VALUES {names}) m(column_name)
  LEFT JOIN (SELECT column_name, quantile_cont(value, 0.25) AS p25,
                    quantile_cont(value, 0.75) AS p75
             FROM measure_values WHERE value IS NOT NULL GROUP BY column_name) q
  ON m.column_name = q.column_name)"""


def _short(table: str, col: str) -> str:
    from orderlens.functions.text import strip_ws_sql
    head = f"split_part({strip_ws_sql(col)}, '.', 1)"
    return f"count(*) FILTER (WHERE {col} IS NOT NULL AND length({head}) < 5)"


def _quality_audit_sql() -> str:
    from orderlens.functions.parse import parse_timestamp_sql
    from orderlens.functions.text import strip_ws_sql
    st = strip_ws_sql("order_status")
    dl = parse_timestamp_sql("order_delivered_customer_date")
    bad = " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND {parse_timestamp_sql(c)} IS NULL)"
                     for c in ORDER_TIMESTAMPS)
    cat = strip_ws_sql("product_category_name")

    def dup(table, key):
        return (f"count(*) - count(DISTINCT {key}) - "
                f"CASE WHEN count(*) > count({key}) THEN 1 ELSE 0 END")

    rows = [
        ("duplicate_customer_id", "raw_customers", dup("raw_customers", "customer_id")),
        ("duplicate_order_id", "raw_orders", dup("raw_orders", "order_id")),
        ("duplicate_product_id", "raw_products", dup("raw_products", "product_id")),
        ("duplicate_seller_id", "raw_sellers", dup("raw_sellers", "seller_id")),
        ("delivered_without_time", "raw_orders",
         f"count(*) FILTER (WHERE {st} = 'delivered' AND {dl} IS NULL)"),
        ("canceled_but_delivered", "raw_orders",
         f"count(*) FILTER (WHERE {st} = 'canceled' AND {dl} IS NOT NULL)"),
        ("review_answered_before_created", "raw_order_reviews",
         f"count(*) FILTER (WHERE {parse_timestamp_sql('review_answer_timestamp')} < "
         f"{parse_timestamp_sql('review_creation_date')})"),
        ("product_without_category", "raw_products",
         f"count(*) FILTER (WHERE {cat} IS NULL OR {cat} = 'nan')"),
        ("product_without_weight", "raw_products",
         "count(*) FILTER (WHERE product_weight_g IS NULL)"),
        ("short_customer_zip", "raw_customers", _short("raw_customers", "customer_zip_code_prefix")),
        ("short_seller_zip", "raw_sellers", _short("raw_sellers", "seller_zip_code_prefix")),
        ("short_geolocation_zip", "raw_geolocation",
         _short("raw_geolocation", "geolocation_zip_code_prefix")),
        ("review_title_missing", "raw_order_reviews",
         "count(*) FILTER (WHERE review_comment_title IS NULL)"),
        ("review_message_missing", "raw_order_reviews",
         "count(*) FILTER (WHERE review_comment_message IS NULL)"),
        ("unparsable_order_timestamp", "raw_orders", bad),
    ]
    return "\nUNION ALL ".join(f"SELECT '{f}' AS finding, '{t}' AS table_name, "
                               f"CAST({e} AS BIGINT) AS n FROM {t}" for f, t, e in rows)


def _clean_orders_cte() -> str:
    from orderlens.operators.cleaning import CLEAN_SELECTS
    return f"clean_orders AS ({CLEAN_SELECTS['clean_orders']})"


def _clean_reviews_cte() -> str:
    from orderlens.operators.cleaning import CLEAN_SELECTS
    return f"clean_order_reviews AS ({CLEAN_SELECTS['clean_order_reviews']})"


def _value_counts_sql() -> str:
    from orderlens.functions.text import strip_ws_sql
    return f"""SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name
  ORDER BY n DESC, value) AS INTEGER) AS rank FROM (
  SELECT column_name, value, count(*)::BIGINT AS n FROM (
    SELECT 'order_status' AS column_name, {strip_ws_sql('order_status')} AS value FROM raw_orders
    UNION ALL SELECT 'product_category_name', {strip_ws_sql('product_category_name')}
    FROM raw_products) WHERE value IS NOT NULL GROUP BY 1, 2)"""


def _short_zip_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({_short(t, c)} AS BIGINT) AS short, "
        f"count(*)::BIGINT AS rows FROM {t}"
        for t, c in (("raw_customers", "customer_zip_code_prefix"),
                     ("raw_sellers", "seller_zip_code_prefix"),
                     ("raw_geolocation", "geolocation_zip_code_prefix")))


def _duplicate_rows_sql() -> str:
    from orderlens.schemas import RAW_TABLES
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows, "
        f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))"
        f"::BIGINT AS extra_rows" for t in RAW_TABLES)


def _duplicate_keys_sql() -> str:
    keys = (("raw_customers", "customer_id"), ("raw_orders", "order_id"),
            ("raw_products", "product_id"), ("raw_sellers", "seller_id"),
            ("raw_order_reviews", "review_id"))
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST(count(*) - count(DISTINCT {k}) "
        f"- CASE WHEN count(*) > count({k}) THEN 1 ELSE 0 END AS BIGINT) AS extra_rows FROM {t}"
        for t, k in keys)


PREVIEW_ROWS_SQL = "SELECT * FROM raw_orders ORDER BY order_id LIMIT 5"
SCHEMA_PROFILE_SQL = _schema_profile_sql()
NULL_PROFILE_SQL = _null_profile_sql()
DESCRIBE_NUMERIC_SQL = _describe_sql()
DUPLICATE_KEY_COUNT_SQL = _duplicate_keys_sql()
DUPLICATE_ROW_COUNT_SQL = _duplicate_rows_sql()
VALUE_COUNTS_SQL = _value_counts_sql()
DAILY_ORDER_VOLUME_SQL = f"""WITH {_clean_orders_cte()}
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*)::BIGINT AS orders
FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""
ORDER_DATE_GAPS_SQL = f"""WITH {_clean_orders_cte()},
days AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM clean_orders
         WHERE order_purchase_timestamp IS NOT NULL)
SELECT CAST(s AS DATE) AS gap_date
FROM (SELECT min(d) AS lo, max(d) AS hi FROM days) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(s)
WHERE b.lo IS NOT NULL AND CAST(s AS DATE) NOT IN (SELECT d FROM days)"""
STATUS_NULL_CROSSTAB_SQL = f"""WITH {_clean_orders_cte()}
SELECT order_status, 'order_delivered_carrier_date' AS column_name,
  count(order_delivered_carrier_date)::BIGINT AS present,
  count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)::BIGINT AS missing
FROM clean_orders GROUP BY 1
UNION ALL
SELECT order_status, 'order_delivered_customer_date',
  count(order_delivered_customer_date)::BIGINT,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL)::BIGINT
FROM clean_orders GROUP BY 1"""
REVIEW_CHRONOLOGY_VIOLATIONS_SQL = f"""WITH {_clean_reviews_cte()}
SELECT review_id, order_id, review_creation_date, review_answer_timestamp
FROM clean_order_reviews WHERE review_answer_timestamp < review_creation_date"""
PRODUCTS_MISSING_WEIGHT_SQL = """SELECT product_id, product_category_name FROM raw_products
WHERE product_weight_g IS NULL"""
IQR_BOUNDS_SQL = f"""WITH measure_values AS ({_measure_values_sql()}),
{_iqr_sql()}
SELECT * FROM bounds"""
IQR_OUTLIERS_SQL = f"""WITH measure_values AS ({_measure_values_sql()}),
{_iqr_sql()}
SELECT v.product_id, v.column_name, v.value FROM measure_values v
JOIN bounds b ON v.column_name = b.column_name
WHERE v.value IS NOT NULL AND (v.value < b.lower OR v.value > b.upper)"""
SHORT_ZIP_AUDIT_SQL = _short_zip_sql()
EDA_QUALITY_AUDIT_SQL = _quality_audit_sql()
