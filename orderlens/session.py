"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are compared in UTC,
# adaptive execution re-plans joins (runtime broadcast of small sides, skew
# splitting of hot keys such as the dominant seller) and coalesces partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task: input splits and post-shuffle partitions both aim here,
# small enough to sort and aggregate in executor memory without heavy spills.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a given input size and cluster core count.

    Shuffles start with enough partitions for about 256 MiB each (at least
    two waves of the cluster's cores) and adaptive execution coalesces the
    small ones; scans split files into 256 MiB pieces.  For 100 TB on 8,000
    cores this gives about 400,000 initial shuffle partitions.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def build_session(master: str | None = "local[*]", app_name: str = "orderlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package.

    ``master=None`` leaves the choice to spark-submit or the cluster's defaults,
    and so does leaving out ``shuffle_partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled", "spark.sql.ansi.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def require_utc(spark: SparkSession) -> None:
    """Zone-less timestamps are compared and formatted in UTC.

    In a zone with daylight-saving shifts, interval and formatting functions
    can move even zone-less values, so every job pins the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set by the deployment.  Only in local
    mode, where every task runs on this machine, is a temporary folder created
    and registered when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/orderlens-runs/{name}-{uuid.uuid4().hex[:12]}"
