"""Stored tables: parquet folders, catalog registration and versioned publishing.

A published table lives in its own version folder.  Publishing writes the
new version completely, then marks it published and points the catalog
table at it, so readers never see a half-written table and a rejected
refresh leaves the previous version current.  Old versions are kept;
removing them is left to the retention policy of the storage.

Tables that belong together are published by one marker for all of them, so
they change at the same moment.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder`` (no recursion)."""
    fs, hpath = hadoop_fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of the file ``path`` or of each file directly inside the folder; ``path`` may be a pattern."""
    fs, hpath = hadoop_fs(spark, path)
    return [s.getLen() for found in fs.globStatus(hpath) or [] for s in fs.listStatus(found.getPath()) if s.isFile()]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``; empty if it does not exist."""
    if not path_exists(spark, folder):
        return []
    fs, hpath = hadoop_fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (names starting with '_' are ignored by readers)."""
    fs, hpath = hadoop_fs(spark, path)
    fs.create(hpath, True).close()


def write_parquet_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to the new folder ``path``; return the rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")


def register_table(spark: SparkSession, schema: str, table: str, path: str,
                   columns: StructType | None = None) -> None:
    """Point the catalog table ``schema.table`` at the parquet folder ``path``.

    Passing the known ``columns`` spares the catalog a pass over file footers.
    """
    name = f"{schema}.{table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    elif columns is not None:
        spark.catalog.createTable(name, path=path, source="parquet", schema=columns)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def register_partitioned(spark: SparkSession, schema: str, table: str, path: str) -> None:
    """Replace the catalog entry of a table whose folder has partition folders.

    The catalog keeps its own list of partitions, which would still be the
    former version's, or empty.  The files of external tables stay.
    """
    name = f"{schema}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)


PUBLISHED = "_PUBLISHED"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def table_root(root: str, schema: str, table: str) -> str:
    return f"{root}/{schema}/{table}"


def current_version(spark: SparkSession, root: str, schema: str, table: str) -> str | None:
    """Path of the newest published version of a table, or None."""
    base = table_root(root, schema, table)
    for name in sorted(list_dirs(spark, base), reverse=True):
        if name.startswith("version=") and (path_exists(spark, f"{base}/{name}/{PUBLISHED}")
                                            or path_exists(spark, f"{root}/{schema}/{PUBLISHED}/{name}")):
            return f"{base}/{name}"
    return None


def write_version(df: DataFrame, root: str, schema: str, table: str, version: str
                  ) -> tuple[str, int]:
    """Write a complete new, not yet published, version folder; returns (path, rows)."""
    path = f"{table_root(root, schema, table)}/version={version}"
    return path, write_parquet_counted(df, path)


def publish_version(spark: SparkSession, root: str, schema: str, table: str, path: str,
                    columns: StructType | None = None) -> None:
    """Make ``path`` the current version of the table, for files and the catalog."""
    write_marker(spark, f"{path}/{PUBLISHED}")
    ensure_schema(spark, schema, f"{root}/{schema}")
    register_table(spark, schema, table, path, columns)


def publish_together(spark: SparkSession, root: str, schema: str, version: str,
                     tables: dict[str, StructType]) -> None:
    """Make a version of several tables current in one step, then point the catalog at them.

    After a stop between two catalog entries, ``read_current`` already gives the
    new version of every table, and the next publish mends the catalog.
    """
    ensure_schema(spark, schema, f"{root}/{schema}")
    write_marker(spark, f"{root}/{schema}/{PUBLISHED}/version={version}")
    for table, columns in tables.items():
        register_table(spark, schema, table, f"{table_root(root, schema, table)}/version={version}", columns)


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Run independent Spark actions from several driver threads; returns their results.

    Small tables then share the cluster instead of queueing one job at a time.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks) or 1))) as pool:
        futures = {key: pool.submit(fn) for key, fn in tasks.items()}
        return {key: f.result() for key, f in futures.items()}


def read_current(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame:
    path = current_version(spark, root, schema, table)
    if path is None:
        raise FileNotFoundError(f"{schema}.{table} has no published version under {root}")
    return spark.read.parquet(path)
