"""Per-minute rollups of the trace and the profiles built on them.

A minute row holds ``total`` (lines with a request ID), ``cold`` (lines whose dependency-deploy
cost is above 0) and ``cold_rate = cold / total`` (NULL when total is 0). Gaps are not filled:
a minute without lines has no row. Every rollup is a hash aggregation with a map-side partial
step, so a function that owns a large share of the lines is pre-combined in each task before
the shuffle and never lands whole in one task.

Jobs that fold the lines of kept files read the landed trace once (``fold_kept_files``): the file
checks ride along with the job's own first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import LABEL_THRESHOLD
from minutewise.functions.columns import (
    clean_text,
    day_from_file_name,
    event_instant_seconds,
    folder_name,
    ratio,
    seconds_since_trace_start,
)
from minutewise.session import fresh_path, write_table
from minutewise.sources import trace as tr

MINUTE_COLUMNS = ("day", "minute", "total", "cold", "cold_rate")


def counts(group_cols) -> list:
    """The aggregate expressions of a rollup over typed lines."""
    return [
        F.count("requestID").alias("total"),
        F.coalesce(F.sum("is_cold"), F.lit(0)).cast("bigint").alias("cold"),
    ]


def minute_rollup(typed: DataFrame, keys=()) -> DataFrame:
    """One row per (*keys, day, minute) with total, cold and cold_rate.

    Lines from several folders and from both spellings of a day's file merge into one row.
    """
    keys = list(keys)
    out = typed.groupBy(*keys, "day", "minute").agg(*counts(keys))
    return out.select(
        *keys,
        F.col("day").cast("int").alias("day"),
        F.col("minute").cast("int").alias("minute"),
        "total",
        "cold",
        ratio("cold", "total").alias("cold_rate"),
    )


def summed(*names: str) -> list:
    """Partial counts added up further; 0 where there is none."""
    return [F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def fold_kept_files(landed: DataFrame, keys, aggregates, days=None) -> DataFrame:
    """Lines of kept files folded to one row per (source_file, *keys), from a single scan.

    Columns: source_file, *keys, rows (lines), the ``aggregates`` over typed lines, and the file's
    day. The file checks' line flags are folded in the same aggregation, which has a map-side
    partial step. That table, far smaller than the lines, is written to the shared folder; the
    file verdicts are folded from it, and only kept files' rows are returned. A later call reads
    the trace again, so it sees files that landed in between.

    With ``days`` only files of those days are read further than their name. Raises NoTraceFileKept
    when no file of the whole trace is kept.
    """
    chosen = landed if days is None else landed.filter(day_from_file_name("source_file").isin([int(d) for d in days]))
    lines = tr.typed_lines(chosen).select("*", *tr.typed_line_flags())
    folds = lines.groupBy("source_file", *keys).agg(
        F.count(F.lit(1)).alias("rows"), *aggregates, *tr.folded_flags())
    folds = write_table(folds, fresh_path(landed.sparkSession, "file_folds"))
    per_file = folds.groupBy("source_file").agg(F.sum("rows").alias("rows"), *tr.folded_flags())
    kept = tr.kept_files(tr.verdicts_from_flags(per_file), may_be_none=days is not None)
    if days is not None and kept.isEmpty():
        tr.kept_files(tr.file_verdicts(landed))
    return folds.drop("missing_col", "bad_time", "bad_cost").join(kept, "source_file", "inner")


def kept_minute_rollup(landed: DataFrame, keys=(), days=None) -> DataFrame:
    """The minute rollup of the kept trace files, of all days or only ``days``, from a single scan.

    Equal to ``minute_rollup(typed_lines(kept_lines(landed)), keys)``.
    ``cluster`` in ``keys`` is the landing folder.
    """
    keys = list(keys)
    rows = fold_kept_files(landed, [*(k for k in keys if k != "cluster"), "minute"], counts(()), days)
    if "cluster" in keys:
        rows = with_cluster(rows)
    out = rows.groupBy(*keys, "day", "minute").agg(*summed("total", "cold"))
    return out.select(
        *keys,
        F.col("day").cast("int").alias("day"),
        F.col("minute").cast("int").alias("minute"),
        "total",
        "cold",
        ratio("cold", "total").alias("cold_rate"),
    )


def with_cluster(typed: DataFrame) -> DataFrame:
    """Adds ``cluster``: the landing folder, the part of source_file before its last '/'."""
    return typed.withColumn("cluster", folder_name("source_file"))


def trace_overview(minutes: DataFrame) -> DataFrame:
    """One row: distinct days, minute rows, requests, cold starts, pooled and mean cold rates."""
    return minutes.agg(
        F.countDistinct("day").alias("days"),
        F.count(F.lit(1)).alias("minute_rows"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.sum("cold"), F.lit(0)).cast("bigint").alias("cold_starts"),
        F.avg("cold_rate").alias("mean_cold_rate"),
    ).select(
        "days", "minute_rows", "total_requests", "cold_starts",
        ratio("cold_starts", "total_requests").alias("pooled_cold_rate"),
        "mean_cold_rate",
    )


def daily_cold_rate(minutes: DataFrame, keys=()) -> DataFrame:
    """Per (*keys, day): summed total and cold, and their ratio (a ratio of sums)."""
    keys = list(keys)
    out = minutes.groupBy(*keys, "day").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("cold").cast("bigint").alias("cold"),
    )
    return out.select(*keys, "day", "total", "cold", ratio("cold", "total").alias("cold_rate"))


def hourly_profile(minutes: DataFrame, keys=()) -> DataFrame:
    """Per (*keys, hour of day) over all days: minute rows and the mean of per-minute rates."""
    keys = list(keys)
    hour = F.floor(F.col("minute") / 60).cast("int").alias("hour")
    return minutes.groupBy(*keys, hour).agg(
        F.count(F.lit(1)).alias("minute_rows"),
        F.avg("cold_rate").alias("mean_cold_rate"),
    )


def cold_rate_timeline(minutes: DataFrame) -> DataFrame:
    """Volume and cold rate on one continuous hour axis; day 0 falls at negative hours."""
    hours = F.col("minute") / 60.0 + (F.col("day") - 1) * 24.0
    return minutes.select("day", "minute", hours.alias("hours"), "total", "cold_rate")


def function_overview(minutes: DataFrame, key: str = "funcName") -> DataFrame:
    """Per series: active days and minutes, requests, cold, pooled and mean rates, peak volume."""
    out = minutes.groupBy(key).agg(
        F.countDistinct("day").alias("days"),
        F.count(F.lit(1)).alias("minute_rows"),
        F.sum("total").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
        F.avg("cold_rate").alias("mean_cold_rate"),
        F.max("total").cast("bigint").alias("peak_total"),
    )
    return out.select(
        key, "days", "minute_rows", "requests", "cold",
        ratio("cold", "requests").alias("pooled_cold_rate"),
        "mean_cold_rate", "peak_total",
    )


def top_cold_functions(minutes: DataFrame, k: int = 20, min_requests: int = 1000,
                       key: str = "funcName") -> DataFrame:
    """The k busiest-enough series with the highest pooled cold rate, ranked 1..k.

    Ties go to more requests, then to the name. The ranking runs on one row per series after
    the aggregation; the limit is the report's purpose.
    """
    per = minutes.groupBy(key).agg(
        F.sum("total").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
    ).filter(F.col("requests") >= min_requests)
    per = per.withColumn("cold_rate", ratio("cold", "requests"))
    top = per.orderBy(F.desc("cold_rate"), F.desc("requests"), F.asc(key)).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("cold_rate"), F.desc("requests"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "requests", "cold", "cold_rate")


def normalized_runtime(c: str = "runtime"):
    """Catalog runtime in lower case, without white space around it; 'unknown' when missing or blank."""
    v = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(v.isNull() | (v == ""), F.lit("unknown")).otherwise(v)


def cold_rate_by_runtime(minutes: DataFrame, catalog: DataFrame, key: str = "funcName") -> DataFrame:
    """Pooled cold rate per language runtime of the function catalog.

    Minutes are first folded to one row per function (partial aggregation), so the join with the
    catalog is function-sized on both sides, whatever the trace volume.
    """
    per_fn = minutes.groupBy(key).agg(
        F.sum("total").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
    )
    cat = catalog.select(key, "runtime").dropDuplicates([key])
    joined = per_fn.join(cat, key, "left").withColumn("runtime", normalized_runtime())
    out = joined.groupBy("runtime").agg(
        F.countDistinct(key).alias("functions"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
    )
    return out.select("runtime", "functions", "requests", "cold", ratio("cold", "requests").alias("cold_rate"))


def tenant_daily_cold_rate(landed: DataFrame) -> DataFrame:
    """Per (userID, day): total, cold and pooled rate; NULL userID lines form one group."""
    out = fold_kept_files(landed, ["userID"], counts(())).groupBy("userID", "day").agg(*summed("total", "cold"))
    return out.select(
        F.col("userID").cast("bigint").alias("userID"),
        F.col("day").cast("int").alias("day"),
        "total", "cold", ratio("cold", "total").alias("cold_rate"),
    )


def orphan_functions(landed: DataFrame, catalog: DataFrame, key: str = "funcName") -> DataFrame:
    """Functions with traffic but no catalog row of exactly the same name."""
    per_fn = fold_kept_files(landed, [key], ()).groupBy(key).agg(
        F.sum("rows").cast("bigint").alias("lines"),
        F.min("day").cast("int").alias("first_day"),
        F.max("day").cast("int").alias("last_day"),
    )
    return per_fn.join(catalog.select(key), key, "left_anti").select(key, "lines", "first_day", "last_day")


def approx_distinct_requests(landed: DataFrame, lg_buckets: int = 14, key: str = "funcName") -> DataFrame:
    """Per (function, day): exact line count and a HyperLogLog count of distinct request IDs.

    With 2^14 buckets the relative standard deviation is below 1%, and small groups are counted exactly.
    The sketches merge map-side, so a function's IDs are never gathered in one place. They take hashes of
    the IDs, since a sketch skips empty text.
    """
    hashed = F.when(F.col("requestID").isNotNull(), F.xxhash64("requestID"))
    folds = fold_kept_files(landed, [key], [F.hll_sketch_agg(hashed, lg_buckets).alias("ids")])
    out = folds.groupBy(key, "day").agg(
        F.sum("rows").cast("bigint").alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).cast("bigint").alias("distinct_ids"),
    )
    return out.select(key, F.col("day").cast("int").alias("day"), "lines", "distinct_ids")


def landing_delays(typed: DataFrame) -> DataFrame:
    """Per line: seconds between the request instant and its landing (may be negative)."""
    instant = event_instant_seconds("day", "time_s")
    return typed.select("day", (seconds_since_trace_start("landed_at") - instant).alias("delay"))


def landing_delay_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: line count, approximate p50/p90/p99 and the exact maximum landing delay.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at most
    1 / accuracy of the lines, so 10,000 keeps it well inside 1%.
    """
    d = landing_delays(typed)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        q.alias("q"),
        F.max("delay").alias("max_delay"),
    )
    return out.select(
        F.col("day").cast("int").alias("day"), "lines",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_delay",
    )


def container_load(landed: DataFrame, key: str = "funcName") -> DataFrame:
    """Per (function, day): how many containers served it and how hard each one worked.

    A container is a (landing folder, podID) pair, since pod names repeat across clusters. Lines
    are folded to one row per container first, then per function and day; both steps are hash
    aggregations, so a busy function's lines are pre-combined in every task before each shuffle.
    ``requests`` and ``cold`` cover all lines of the function-day; the per-container figures use
    the lines with a pod (``unplaced_lines`` counts those without one).
    """
    folds = fold_kept_files(landed.withColumn("pod", clean_text("podID")), [key, "pod"], counts(()))
    pods = with_cluster(folds).groupBy(key, "day", "cluster", "pod").agg(
        *summed("total", "cold"), F.sum("rows").alias("lines"))
    placed = F.col("pod").isNotNull()
    out = pods.groupBy(key, "day").agg(
        F.count(F.when(placed, 1)).alias("containers"),
        F.sum("total").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
        F.sum(F.when(placed, F.col("total"))).alias("placed_requests"),
        F.sum(F.when(placed, F.col("cold"))).alias("placed_cold"),
        F.max(F.when(placed, F.col("total"))).alias("max_container_requests"),
        F.coalesce(F.sum(F.when(~placed, F.col("lines"))), F.lit(0)).cast("bigint").alias("unplaced_lines"),
    )
    return out.select(
        key, F.col("day").cast("int").alias("day"), "containers", "requests", "cold",
        ratio("placed_requests", "containers").alias("requests_per_container"),
        F.col("max_container_requests").cast("bigint").alias("max_container_requests"),
        ratio("placed_cold", "containers").alias("cold_per_container"),
        "unplaced_lines",
    )


def high_cold_streaks(minutes: DataFrame, keys=("funcName",), threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Per (*keys, day): runs of consecutive minutes whose cold rate is above ``threshold``.

    A minute without lines has no row and so breaks a run. ``longest_start`` is the first minute
    of the longest run (the earliest one on a tie). Runs are numbered by the usual
    minute-minus-rank rule over the (series, day) window, at most 1,440 rows per group, and both
    folds that follow reuse that window's partitioning, so the only shuffles are the rollup's and
    the window's.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "day").orderBy("minute")
    high = minutes.filter(F.col("cold_rate") > threshold).select(*keys, "day", "minute")
    runs = high.withColumn("run", F.col("minute") - F.row_number().over(w)).groupBy(*keys, "day", "run").agg(
        F.min("minute").alias("start"), F.count(F.lit(1)).alias("length"))
    out = runs.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("streaks"),
        F.sum("length").cast("bigint").alias("high_minutes"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct((-F.col("length")).alias("neg_length"), F.col("start"))).alias("longest_start"),
    )
    return out.select(*keys, F.col("day").cast("int").alias("day"), "streaks", "high_minutes", "longest_streak",
                      F.col("longest_start").cast("int").alias("longest_start"))
