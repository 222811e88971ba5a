"""Ingest jobs: landed trace -> file report, typed rows, minute series, feature tables.

Each job takes the folder that holds the input tables and returns a DataFrame. Jobs that
produce a table other jobs build on write it, partitioned by day, below the session's shared
checkpoint folder and return it read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.config import FUNCTION_FEATURE_COLUMNS
from minutewise.operators import as_known, causes, configuration, containers, drift
from minutewise.operators import features as feat
from minutewise.operators import keepalive, rollup, triggers
from minutewise.session import fresh_path, write_table
from minutewise.sources import tables
from minutewise.sources import trace as tr


def kept_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of kept files (all landed columns plus day, time_s, minute, cost, is_cold)."""
    landed = tables.requests(spark, tables_dir)
    return tr.typed_lines(tr.kept_lines(landed))


def minutes(spark: SparkSession, tables_dir: str, keys=(), days=None) -> DataFrame:
    """The minute series of the kept trace (or only of ``days``), per ``keys``, from one scan of the trace."""
    return rollup.kept_minute_rollup(tables.requests(spark, tables_dir), keys, days)


def feature_table(spark: SparkSession, tables_dir: str, keys=(), days=None) -> DataFrame:
    """The feature table of the kept trace (or only of ``days``), per ``keys`` (lazy, not written)."""
    return feat.build_feature_table(minutes(spark, tables_dir, keys, days), keys)


def trace_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: day, line count, kept flag and the rejection reason."""
    return tr.file_verdicts(tables.requests(spark, tables_dir))


def typed_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of every kept file."""
    return tr.typed_trace(tables.requests(spark, tables_dir))


def ingest_trace_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject broken files whole and roll the kept lines up to one global minute series.

    The minute table is written partitioned by day and returned read back.
    """
    out = minutes(spark, tables_dir)
    return write_table(out, fresh_path(spark, "minutes"), partition_by=("day",))


def minutes_from_files(spark: SparkSession, paths, glob: str = "day_*.csv") -> DataFrame:
    """The global minute series of a folder, or a list of files, of headed CSV traces.

    Files are judged as those of the landed table, and the verdict on each is written. Raises FileNotFoundError
    when no file is found and NoTraceFileKept when none is kept.
    """
    out = rollup.kept_minute_rollup(tr.read_trace_csv(spark, paths, glob=glob))
    return write_table(out, fresh_path(spark, "minutes"), partition_by=("day",))


def minute_rollup_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One minute series per function, written partitioned by day."""
    out = minutes(spark, tables_dir, ("funcName",))
    return write_table(out, fresh_path(spark, "minutes_by_function"), partition_by=("day",))


def minute_rollup_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One minute series per landing folder (cluster)."""
    return minutes(spark, tables_dir, ("cluster",))


def trace_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.trace_overview(minutes(spark, tables_dir))


def daily_cold_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.daily_cold_rate(minutes(spark, tables_dir))


def hourly_cold_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.hourly_profile(minutes(spark, tables_dir))


def cold_rate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.cold_rate_timeline(minutes(spark, tables_dir))


def tenant_daily_cold_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.tenant_daily_cold_rate(tables.requests(spark, tables_dir))


def function_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.function_overview(minutes(spark, tables_dir, ("funcName",)))


def daily_cold_rate_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.daily_cold_rate(minutes(spark, tables_dir, ("funcName",)), ("funcName",))


def hourly_profile_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.hourly_profile(minutes(spark, tables_dir, ("funcName",)), ("funcName",))


def top_cold_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.top_cold_functions(minutes(spark, tables_dir, ("funcName",)))


def cold_rate_by_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.cold_rate_by_runtime(minutes(spark, tables_dir, ("funcName",)),
                                       tables.func_catalog(spark, tables_dir))


def orphan_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.orphan_functions(tables.requests(spark, tables_dir), tables.func_catalog(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.approx_distinct_requests(tables.requests(spark, tables_dir))


def landing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.landing_delay_quantiles(kept_typed(spark, tables_dir))


def rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.rolling_features(minutes(spark, tables_dir))


def lag_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.lag_trend_features(minutes(spark, tables_dir))


def day_normalized_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.day_normalized_volume(minutes(spark, tables_dir))


def burst_and_acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.burst_and_acceleration(minutes(spark, tables_dir))


def horizon_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.horizon_labels(minutes(spark, tables_dir))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global 33-column feature table, written partitioned by day."""
    out = feature_table(spark, tables_dir)
    return write_table(out, fresh_path(spark, "features"), partition_by=("day",))


def feature_table_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of every function's own series, written partitioned by day."""
    out = feature_table(spark, tables_dir, ("funcName",)).select(*FUNCTION_FEATURE_COLUMNS)
    return write_table(out, fresh_path(spark, "features_by_function"), partition_by=("day",))


def hourly_high_cold_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: feature rows, rows labelled high-risk five minutes ahead, and the share."""
    ft = feature_table(spark, tables_dir)
    out = ft.groupBy("hour").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.coalesce(F.sum("target_5min"), F.lit(0)).cast("bigint").alias("high_risk"),
    )
    return out.select("hour", "minutes", "high_risk", (F.col("high_risk") / F.col("minutes")).alias("share"))


def cold_start_cost_by_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cold starts and deploy seconds per configured runtime and memory size."""
    return configuration.cold_start_cost_by_memory(tables.requests(spark, tables_dir),
                                                   tables.func_catalog(spark, tables_dir))


def keepalive_gap_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function, idle gaps against its keep-alive and the cold starts a longer one would avoid."""
    return configuration.keepalive_gap_analysis(tables.requests(spark, tables_dir),
                                                tables.func_catalog(spark, tables_dir))


def error_rate_by_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function and day, the error share of cold versus warm requests."""
    return configuration.error_rate_by_cold_start(tables.requests(spark, tables_dir))


def container_load_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function and day, the containers that served it and the load and cold starts per container."""
    return rollup.container_load(tables.requests(spark, tables_dir))


def cold_runtime_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function, how much longer cold requests run than warm ones."""
    return configuration.cold_runtime_penalty(tables.requests(spark, tables_dir))


def high_cold_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function and day, runs of consecutive minutes with a high cold rate and the longest one."""
    return rollup.high_cold_streaks(minutes(spark, tables_dir, ("funcName",)))


def keepalive_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function, arrivals that would start a container under 1, 2, 5 and 10 times its keep-alive."""
    return configuration.keepalive_what_if(tables.requests(spark, tables_dir), tables.func_catalog(spark, tables_dir))


def idle_container_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function, how long its containers stay up, how much of that is idle memory, and how many are up at once."""
    return containers.idle_container_cost(tables.requests(spark, tables_dir), tables.func_catalog(spark, tables_dir))


def cold_start_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each function's cold starts happened: first use, keep-alive run out, all busy, or reclaimed too early."""
    return causes.cold_start_causes(tables.requests(spark, tables_dir), tables.func_catalog(spark, tables_dir))


def features_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of every function from the lines landed by each decision, written partitioned by day."""
    out = as_known.features_as_known(tables.requests(spark, tables_dir))
    return write_table(out, fresh_path(spark, "features_as_known"), partition_by=("day",))


def allocate_keepalive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keep-alive time for every function, with fewer cold starts in all for no more idle memory than today."""
    return keepalive.allocate_keepalive(tables.requests(spark, tables_dir), tables.func_catalog(spark, tables_dir))


def warming_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function, the other function of its tenant whose requests best announce its cold starts."""
    return triggers.warming_triggers(tables.requests(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's distribution on every later day has moved from the training days, all functions pooled."""
    return drift.feature_drift(feature_table(spark, tables_dir, ("funcName",)))
