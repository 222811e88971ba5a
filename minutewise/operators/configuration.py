"""What cold starts cost, and how a function's configuration (memory, runtime, keep-alive) relates to them.

All jobs here take the landed trace, keep the lines of kept files and fold them to function-sized
or instant-sized rows before anything is joined to the catalog, so the catalog join never sees the
raw trace. The per-function folds are hash aggregations with a map-side partial step, so a
function that owns a large share of the lines is pre-combined in every task before the shuffle;
the gap analysis sorts arrivals only within (function, minute) slices, never a whole function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import BROADCAST_ROW_LIMIT
from minutewise.functions.columns import clean_text, event_instant_seconds, ratio
from minutewise.operators.rollup import counts, fold_kept_files, normalized_runtime, summed
from minutewise.session import bounded_broadcast, fresh_path, write_table
from minutewise.sources.trace import kept_lines, typed_lines


def cold_start_cost_by_memory(landed: DataFrame, catalog: DataFrame, key: str = "funcName") -> DataFrame:
    """Cold starts and dependency-deploy seconds per (runtime, configured memory).

    ``deploy_seconds`` sums the cost of cold lines (cost above 0); ``mean_deploy_seconds`` is that
    sum per cold line. Functions without a catalog row fall into runtime 'unknown' with NULL memory.
    """
    seconds = F.coalesce(F.sum(F.when(F.col("is_cold") == 1, F.col("cost"))), F.lit(0.0)).alias("deploy_seconds")
    per_fn = fold_kept_files(landed, [key], [*counts(()), seconds]).groupBy(key).agg(
        *summed("total", "cold"), F.sum("deploy_seconds").alias("deploy_seconds"))
    cat = catalog.select(key, "runtime", "memoryMB").dropDuplicates([key])
    joined = per_fn.join(cat, key, "left").withColumn("runtime", normalized_runtime())
    out = joined.groupBy("runtime", "memoryMB").agg(
        F.countDistinct(key).alias("functions"),
        F.sum("total").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
        F.sum("deploy_seconds").alias("deploy_seconds"),
    )
    return out.select(
        "runtime",
        F.col("memoryMB").cast("int").alias("memoryMB"),
        "functions", "requests", "cold",
        ratio("cold", "requests").alias("cold_rate"),
        "deploy_seconds",
        ratio("deploy_seconds", "cold").alias("mean_deploy_seconds"),
    )


def request_gaps(landed: DataFrame, key: str = "funcName", bucket_seconds: int = 60) -> DataFrame:
    """One row per (function, request instant) with the idle gap since the function's previous instant.

    Lines at the same instant are one arrival: ``requests`` counts their request IDs and ``cold``
    their cold lines, and all of them share the gap to the latest strictly earlier instant
    (``gap_sec``, NULL for a function's first instant). The instant is the file's day plus the time
    within the day, the same clock the minute rollups use.

    The ordering is done in two levels so no function's whole history is sorted in one task:
    instants are sorted within (function, time bucket) partitions and written; then only the first
    and last instant of each bucket are ordered along the function. So the lines are shuffled once.
    The bucket width changes nothing in the result, only the task sizes.
    """
    # (no_name, name) stands for the function name as two non-null columns, so a NULL name is a
    # series of its own.
    series = ["no_name", "name"]
    lines = typed_lines(kept_lines(landed)).select(
        F.col(key).isNull().alias("no_name"),
        F.coalesce(F.col(key), F.lit("")).alias("name"),
        event_instant_seconds("day", "time_s").alias("instant"),
        "requestID", "is_cold",
    ).withColumn("bucket", F.floor(F.col("instant") / F.lit(float(bucket_seconds))))
    # One shuffle by (function, bucket) serves both the instant fold and the sort within buckets.
    instants = (
        lines.repartition(*series, "bucket")
        .groupBy(*series, "bucket", "instant")
        .agg(F.count("requestID").alias("requests"), F.sum("is_cold").cast("bigint").alias("cold"))
    )
    in_bucket = Window.partitionBy(*series, "bucket").orderBy("instant")
    instants = instants.withColumn("previous", F.lag("instant").over(in_bucket))
    instants = write_table(instants, fresh_path(landed.sparkSession, "instants"))

    by_series = Window.partitionBy(*series).orderBy("bucket")
    first_of_buckets = (
        instants.groupBy(*series, "bucket")
        .agg(F.min(F.struct("instant", "requests", "cold")).alias("first"), F.max("instant").alias("last"))
        .select(*series, "first.*", F.lag("last").over(by_series).alias("previous"))
    )
    arrivals = instants.filter(F.col("previous").isNotNull()).drop("bucket").unionByName(first_of_buckets)
    return arrivals.select(
        F.when(~F.col("no_name"), F.col("name")).alias(key),
        "instant", "requests", "cold", (F.col("instant") - F.col("previous")).alias("gap_sec"),
    )


def keepalive_gap_analysis(landed: DataFrame, catalog: DataFrame, key: str = "funcName",
                           bucket_seconds: int = 60, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per function: idle gaps between arrivals against the configured keep-alive.

    A gap longer than ``keepAliveSec`` means the container was reclaimed before the next arrival,
    so cold lines at that arrival (``cold_after_idle``) are the ones a longer keep-alive would have
    avoided. ``cold_within_keepalive`` are cold lines that arrived while a container should still
    have been warm (extra capacity starting up), and ``cold_first`` those at the function's first
    arrival. ``avoidable_share`` is ``cold_after_idle / cold``. Without a configured keep-alive
    (no catalog row or a NULL value) the keep-alive columns are NULL.
    """
    gaps = request_gaps(landed, key, bucket_seconds)
    keep_alive = bounded_broadcast(catalog.select(key, "keepAliveSec").dropDuplicates([key]), max_broadcast_rows)
    rows = gaps.join(keep_alive, key, "left")
    ka = F.col("keepAliveSec")
    idle = F.col("gap_sec") > ka
    per_fn = rows.groupBy(key).agg(
        F.first("keepAliveSec", ignorenulls=True).alias("keepAliveSec"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("cold").cast("bigint").alias("cold"),
        F.count(F.lit(1)).alias("instants"),
        F.max("gap_sec").alias("max_gap_sec"),
        F.count(F.when(idle, 1)).alias("idle_gaps"),
        F.coalesce(F.sum(F.when(F.col("gap_sec").isNull(), F.col("cold"))), F.lit(0)).cast("bigint").alias("cold_first"),
        F.coalesce(F.sum(F.when(idle, F.col("cold"))), F.lit(0)).cast("bigint").alias("cold_after_idle"),
        F.coalesce(F.sum(F.when(F.col("gap_sec") <= ka, F.col("cold"))), F.lit(0)).cast("bigint")
        .alias("cold_within_keepalive"),
    )
    configured = F.col("keepAliveSec").isNotNull()
    return per_fn.select(
        key,
        F.col("keepAliveSec").cast("int").alias("keepAliveSec"),
        "requests", "cold", "instants", "max_gap_sec",
        F.when(configured, F.col("idle_gaps")).alias("idle_gaps"),
        "cold_first",
        F.when(configured, F.col("cold_after_idle")).alias("cold_after_idle"),
        F.when(configured, F.col("cold_within_keepalive")).alias("cold_within_keepalive"),
        F.when(configured, ratio("cold_after_idle", "cold")).alias("avoidable_share"),
    )


def error_rate_by_cold_start(landed: DataFrame, key: str = "funcName") -> DataFrame:
    """Per (function, day): error share of cold versus warm requests.

    A request is a line with a request ID; it failed when its error text is present (not a
    missing token). Only counts leave the scan, so multi-kilobyte stack traces never reach
    the shuffle.
    """
    failed = clean_text("errorMessage").isNotNull()
    cold = F.col("is_cold") == 1
    has_id = F.col("requestID").isNotNull()
    folds = fold_kept_files(landed, [key], [
        F.count_if(has_id & cold).alias("cold_requests"), F.count_if(has_id & cold & failed).alias("cold_errors"),
        F.count_if(has_id & ~cold).alias("warm_requests"), F.count_if(has_id & ~cold & failed).alias("warm_errors"),
    ])
    out = folds.groupBy(key, "day").agg(*summed("cold_requests", "cold_errors", "warm_requests", "warm_errors"))
    return out.select(
        key, F.col("day").cast("int").alias("day"),
        "cold_requests", "cold_errors", ratio("cold_errors", "cold_requests").alias("cold_error_rate"),
        "warm_requests", "warm_errors", ratio("warm_errors", "warm_requests").alias("warm_error_rate"),
    )


def cold_runtime_penalty(landed: DataFrame, key: str = "funcName") -> DataFrame:
    """Per function: mean execution time of cold versus warm requests and the difference.

    A request is a line with a request ID; lines without an execution time count as requests
    but not in the means. ``penalty_ms`` is the cold mean minus the warm mean (NULL when either
    side has no timed request).
    """
    cold = F.col("is_cold") == 1
    has_id = F.col("requestID").isNotNull()
    kinds = {"cold": has_id & cold, "warm": has_id & ~cold}
    folds = fold_kept_files(landed, [key], [column for kind, chosen in kinds.items() for column in (
        F.count_if(chosen).alias(f"{kind}_requests"),
        F.count(F.when(chosen, F.col("runtimeMs"))).alias(f"{kind}_timed"),
        F.sum(F.when(chosen, F.col("runtimeMs"))).alias(f"{kind}_ms"),
    )])
    out = folds.groupBy(key).agg(
        *summed("cold_requests", "warm_requests"),
        *[ratio(F.sum(f"{kind}_ms"), F.sum(f"{kind}_timed")).alias(f"mean_{kind}_runtime_ms") for kind in kinds])
    return out.select(
        key, "cold_requests", "warm_requests", "mean_cold_runtime_ms", "mean_warm_runtime_ms",
        (F.col("mean_cold_runtime_ms") - F.col("mean_warm_runtime_ms")).alias("penalty_ms"),
    )


# Keep-alive multiples tried by the what-if replay: the configured value and 2, 5 and 10 times it.
KEEPALIVE_MULTIPLES = (1, 2, 5, 10)


def keepalive_what_if(landed: DataFrame, catalog: DataFrame, multiples=KEEPALIVE_MULTIPLES, key: str = "funcName",
                      bucket_seconds: int = 60, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per function and keep-alive multiple: arrivals that would find no warm container.

    Under a keep-alive of ``multiple * keepAliveSec`` an arrival starts a container when the idle
    gap before it is longer than that, or when it is the function's first arrival
    (``idle_arrivals``); ``cold_lines`` are the observed cold lines at those arrivals and
    ``idle_share`` is idle arrivals per arrival. Functions without a configured keep-alive are
    left out. Each multiple is one aggregate column of a single pass, unpivoted afterwards.
    """
    gaps = request_gaps(landed, key, bucket_seconds)
    ka = catalog.select(key, "keepAliveSec").dropDuplicates([key]).filter(F.col("keepAliveSec").isNotNull())
    rows = gaps.join(bounded_broadcast(ka, max_broadcast_rows), key, "inner")

    def starts(m):
        return F.col("gap_sec").isNull() | (F.col("gap_sec") > F.col("keepAliveSec") * F.lit(m))

    aggs = [F.first("keepAliveSec").alias("keepAliveSec"), F.count(F.lit(1)).alias("instants")]
    for m in multiples:
        aggs.append(F.count(F.when(starts(m), 1)).alias(f"idle_{m}"))
        aggs.append(F.coalesce(F.sum(F.when(starts(m), F.col("cold"))), F.lit(0)).cast("bigint").alias(f"cold_{m}"))
    per_fn = rows.groupBy(key).agg(*aggs)
    long = per_fn.select(
        key, "keepAliveSec", "instants",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("multiple"), F.col(f"idle_{m}").alias("idle_arrivals"),
                     F.col(f"cold_{m}").alias("cold_lines"))
            for m in multiples
        ])).alias("w"),
    )
    return long.select(
        key,
        F.col("keepAliveSec").cast("int").alias("keepAliveSec"),
        F.col("w.multiple").cast("int").alias("multiple"),
        (F.col("keepAliveSec") * F.col("w.multiple")).cast("bigint").alias("keepalive_sec"),
        "instants",
        F.col("w.idle_arrivals").alias("idle_arrivals"),
        F.col("w.cold_lines").alias("cold_lines"),
        ratio("w.idle_arrivals", "instants").alias("idle_share"),
    )
