"""Small per-batch state tables for ``foreachBatch`` jobs, versioned by micro-batch id.

Micro-batch ``k`` reads the state written by batch ``k - 1`` and writes version ``k``. A batch
that is replayed after a failure overwrites its own version, so a restart neither loses nor
double-counts anything. Versions are plain parquet folders below the job's state folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:012d}"


def read_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """State as left by ``batch_id`` (empty before the first batch)."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(version_path(root, batch_id))
    except AnalysisException as exc:
        _unless_missing(exc)
        return spark.createDataFrame([], schema)


def _unless_missing(exc: AnalysisException) -> None:
    """Only a version that was never written counts as empty; any other fault must not lose state."""
    if exc.getCondition() != "PATH_NOT_FOUND":
        raise exc


def write_version(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write state version ``batch_id`` (replacing a half-written one) and return it read back."""
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest version id holding rows, or -1 when none exists.

    Partition discovery lists only versions with rows, so use it on tables that write at least
    one row per version (such as a progress table).
    """
    try:
        versions = spark.read.parquet(root).select("v").distinct().collect()
    except AnalysisException as exc:
        _unless_missing(exc)
        return -1
    return max((int(r["v"]) for r in versions), default=-1)
