"""CSV exports and loads with quoted multi-line fields and null tokens.

Spark reads a multi-line CSV file in one task.  Files larger than one task
should read are cut into records first (see ``csv_records``), so that many
tasks share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlens.sources.csv_records import read_records
from orderlens.sources.tables import file_sizes, list_files

# Most bytes of a file that one task reads; larger files are read by several.
BLOCK_BYTES = 64 * 1024 * 1024

# Whole-field texts read as missing, besides an empty unquoted field.
NULL_TOKENS = ("NA", "N/A", "NaN", "null")
# A value no real field holds; it lets empty unquoted fields read as null
# while a quoted "" stays an empty string.
_NULL_SENTINEL = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV into the new folder ``path``: inner quotes doubled, line breaks
    kept inside quotes, surrounding white space kept, null as an empty unquoted field."""
    (df.write.mode("errorifexists").option("header", True).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


# How fields are read, whether from files or from single records.
_FIELDS = {"multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "nullValue": _NULL_SENTINEL}


def _reader(spark: SparkSession):
    return spark.read.option("header", True).options(**_FIELDS)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, with large files shared by many tasks."""
    whole = _reader(spark).csv(path)
    if max(file_sizes(spark, path), default=0) <= BLOCK_BYTES:
        return whole
    names = [f"c{n}" for n in range(len(whole.columns))]
    fields = F.from_csv("record", ", ".join(f"{name} string" for name in names), {**_FIELDS, "lineSep": "\n"})
    return read_records(spark, path, BLOCK_BYTES).select(fields.alias("fields")).select("fields.*").toDF(*whole.columns)


def read_csv_strings(spark: SparkSession, path: str,
                     null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Every column as text, named by the header; null tokens become null."""
    raw = _read_text(spark, path)
    return raw.withColumns({c: F.when(~F.col(c).isin(*null_tokens), F.col(c))
                            for c in raw.columns})


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read with a declared schema, binding columns by header name, not position."""
    text = read_csv_strings(spark, path, null_tokens)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        cols.append((c if isinstance(field.dataType, StringType)
                     else c.try_cast(field.dataType)).alias(field.name))
    return text.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read with column types inferred from the text (one extra pass over the data)."""
    return _reader(spark).option("inferSchema", True).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV export: typed and bound by header name with ``schema``,
    otherwise with types inferred from the text."""
    if schema is None:
        return read_csv_inferred(spark, path)
    return read_csv_typed(spark, path, schema)


def load_csv_folder(spark: SparkSession, folder: str, register: bool = True) -> DataFrame:
    """Load every ``*.csv`` file directly in ``folder`` as a table named by its stem.

    Each table is registered as a temporary view; the result lists each
    table's record and header-field counts.
    """
    names = sorted(n for n in list_files(spark, folder) if n.endswith(".csv"))
    parts = []
    for name in names:
        stem = name[: -len(".csv")]
        table = read_csv_strings(spark, f"{folder.rstrip('/')}/{name}", ())
        if register:
            table.createOrReplaceTempView(stem)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(stem).alias("table_name"), "rows",
                             F.lit(len(table.columns)).alias("columns")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, columns int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
