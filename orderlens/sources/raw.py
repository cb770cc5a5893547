"""Access to the nine raw marketplace tables stored as parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import RAW_SCHEMAS
from orderlens.session import require_utc


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema; parquet binds columns by name."""
    require_utc(spark)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


class RawTables:
    """Lazy accessor for the raw tables of one folder: ``raw.orders`` etc."""

    def __init__(self, spark: SparkSession, source_dir: str):
        require_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, short: str) -> DataFrame:
        name = f"raw_{short}"
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(short)
