"""Session settings, shared storage locations and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.config import BROADCAST_ROW_LIMIT

# Settings the jobs rely on: UTC for timestamp arithmetic, AQE for runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "minutewise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def task_parallelism(spark: SparkSession) -> int:
    """The configured shuffle parallelism, used where stages are CPU-bound rather than byte-bound."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and bundles below it so that a lost executor never
    loses work. The folder must be set by whoever starts the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # Local mode runs on one machine, so a private temporary folder is shared by definition.
        path = tempfile.mkdtemp(prefix="minutewise-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/minutewise/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Write a small side, count it, and mark it for broadcast only when it fits.

    Above the bound the frame is returned unmarked, so the join falls back to a shuffle join
    (with AQE skew handling) instead of flooding executors.
    """
    df = write_table(df, fresh_path(df.sparkSession, "small-side"))
    return F.broadcast(df) if df.count() <= max_rows else df


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write a table as parquet (optionally partitioned) and return it read back.

    Reading the written table back cuts the lineage, so later stages never recompute it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    out = spark.read.parquet(path)
    return out.select(*df.columns)
