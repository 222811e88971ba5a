"""Per-function minute counts from the trace read as a stream.

Checks are per line (a stream never sees a whole file): a line is dropped when its file name has
no day, its header lacks a required column, its time is not a finite number, or its cost is junk.
A line is late, and dropped, when it lands more than ``lateness_minutes`` after the end of its
event minute; late lines are counted per minute instead.

Minutes are closed by landing-time progress, not by an event-time watermark: the event minute
wraps modulo a day (a line stamped a few seconds before midnight belongs to minute 1439 of its
file's day), so an event-time watermark could jump a day ahead and silently drop on-time lines.
Each micro-batch therefore (1) folds its lines to per-minute partial counts, (2) merges them
into the open minutes kept from the previous batch, (3) emits the minutes whose lateness limit
has passed the latest landing time seen, and (4) keeps the rest open. State and outputs are
written per batch id, so replays after a failure overwrite rather than duplicate. When the
stream ends, the open minutes are final too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.functions.columns import (
    clean_text,
    day_from_file_name,
    is_finite,
    minute_of_day,
    minute_start_timestamp,
    ratio,
    text_number,
)
from minutewise.sources.trace import header_has
from minutewise.streaming import state as st

LATENESS_MINUTES = 10

OPEN_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("deadline", T.TimestampType()),
    T.StructField("total", T.LongType()),
    T.StructField("cold", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_landed", T.TimestampType())])


def checked_lines(lines: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Lines with ``valid``, ``late``, ``day``, ``minute``, ``deadline`` and ``is_cold``.

    ``deadline`` is the end of the event minute plus the lateness limit.
    """
    # Each text is read once, in the first step; the later steps use its value several times.
    read = lines.select(
        "funcName", "requestID", F.col("landed_at").cast("timestamp").alias("landed"), header_has().alias("has_columns"),
        day_from_file_name("source_file").alias("day"), text_number("time").alias("time_s"),
        clean_text("deployDependencyCost").isNotNull().alias("has_cost"), text_number("deployDependencyCost").alias("cost"))
    valid = F.col("day").isNotNull() & F.col("has_columns") & is_finite("time_s") & (F.col("cost").isNotNull() | ~F.col("has_cost"))
    timed = read.select(
        "funcName", "requestID", "landed", "day", minute_of_day("time_s").alias("minute"),
        F.when(F.col("cost") > 0, 1).otherwise(0).alias("is_cold"), valid.alias("valid"))
    deadline = F.timestamp_add("MINUTE", F.lit(1 + lateness_minutes), minute_start_timestamp("day", "minute"))
    return timed.withColumn("deadline", deadline).select(
        "funcName", "requestID", "landed", "day", "minute", "deadline", "is_cold", "valid",
        F.coalesce(F.col("landed") > F.col("deadline"), F.lit(False)).alias("late"))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str,
                lateness_minutes: int = LATENESS_MINUTES) -> None:
    """Process one micro-batch of landed lines (the ``foreachBatch`` body)."""
    state_root = f"{out_path}/_open"
    progress_root = f"{out_path}/_progress"
    # The lines are read once; everything below works on this fold, which has a row or two for each minute.
    folded = checked_lines(batch, lateness_minutes).groupBy("funcName", "day", "minute", "deadline", "valid", "late").agg(
        F.count(F.lit(1)).alias("lines"), F.count("requestID").alias("total"), F.sum("is_cold").cast("bigint").alias("cold"),
        F.max("landed").alias("max_landed")).persist()
    late = folded.filter("valid AND late").select("funcName", "day", "minute", F.col("lines").alias("late_lines"))
    late.write.mode("overwrite").parquet(f"{out_path}/late/batch_id={batch_id}")

    partial = folded.filter("valid AND NOT late").select("funcName", "day", "minute", "deadline", "total", "cold")
    prev = st.read_version(spark, state_root, batch_id - 1, OPEN_SCHEMA)
    merged = prev.unionByName(partial).groupBy("funcName", "day", "minute", "deadline").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("cold").cast("bigint").alias("cold"))

    prev_progress = st.read_version(spark, progress_root, batch_id - 1, PROGRESS_SCHEMA)
    progress = prev_progress.unionByName(folded.select("max_landed")).agg(
        F.max("max_landed").alias("max_landed"))
    horizon = progress.first()["max_landed"]

    merged = merged.persist()
    if horizon is None:
        closed = merged.limit(0)
        still_open = merged
    else:
        closed = merged.filter(F.col("deadline") < F.lit(horizon))
        still_open = merged.filter(F.col("deadline") >= F.lit(horizon))
    closed.write.mode("overwrite").parquet(f"{out_path}/minutes/batch_id={batch_id}")
    st.write_version(still_open, state_root, batch_id)
    merged.unpersist()
    folded.unpersist()
    # Written last: a progress version marks its batch as complete.
    st.write_version(spark.createDataFrame([(horizon,)], PROGRESS_SCHEMA), progress_root, batch_id)


def start_minute_counts(lines: DataFrame, out_path: str, checkpoint: str,
                        lateness_minutes: int = LATENESS_MINUTES, available_now: bool = True):
    """Start the stream; closed minute rows land in ``out_path/minutes``, late counts in ``late``."""
    spark = lines.sparkSession

    def body(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, out_path, lateness_minutes)

    writer = lines.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_minute_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Emitted minute rows plus the minutes still open when the stream ended.

    A line that arrives out of landing order can reopen a minute already emitted, so rows are summed by minute.
    """
    cols = ["funcName", "day", "minute", "total", "cold"]
    emitted_schema = T.StructType([*OPEN_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])
    emitted = spark.read.schema(emitted_schema).parquet(f"{out_path}/minutes")
    last = st.latest_version(spark, f"{out_path}/_progress")
    open_rows = st.read_version(spark, f"{out_path}/_open", last, OPEN_SCHEMA)
    both = emitted.select(*cols).unionByName(open_rows.select(*cols)).groupBy("funcName", "day", "minute").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("cold").cast("bigint").alias("cold"))
    return both.select("funcName", "day", "minute", "total", "cold", ratio("cold", "total").alias("cold_rate"))


def late_report(spark: SparkSession, out_path: str) -> DataFrame:
    """Late lines per minute over all batches so far."""
    return spark.read.parquet(f"{out_path}/late").groupBy("funcName", "day", "minute").agg(
        F.sum("late_lines").cast("bigint").alias("late_lines"))
