"""Incremental upkeep of the per-function minute table and feature table as trace lines land.

Each run takes the lines landed after the previous run's cut-off, up to its own cut-off. The
store keeps, per landed file, its running rejection flag, and per run what its lines add to every
minute, so a file that turns out broken in a later run has its earlier contributions withdrawn. A run:

1. folds the new lines, in a single scan, to counts per (file, function, day, minute) and stores them;
2. merges the files' flags into the stored ones;
3. works out the changed minutes: the new counts of sound files, less what earlier runs counted for
   newly broken files;
4. adds the changes to the stored minute table by key, where a minute without lines left goes;
5. records its cut-off last, which marks the run complete.

The feature rows of exactly the function-days whose minute rows changed are then rebuilt, and only
those are written (features never cross a function-day, so the rest stays valid); a reader takes each
function-day from the run that last rebuilt it.

Every stored table is written as a new version per run, so a run that stops half way is simply
run again with the same number and overwrites its partial output; a restart neither skips nor
repeats lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.config import FUNCTION_FEATURE_COLUMNS
from minutewise.functions.columns import day_from_file_name, ratio
from minutewise.operators.features import build_feature_table
from minutewise.session import fresh_path
from minutewise.sources import tables
from minutewise.sources.trace import typed_line_flags, typed_lines
from minutewise.streaming import state as st

log = logging.getLogger(__name__)

KEY = ("funcName", "day", "minute")

FLAGS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("broken", T.BooleanType()),
])
MINUTES_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("cold", T.LongType()),
    T.StructField("cold_rate", T.DoubleType()),
])
# ``lines`` tells a minute whose lines all lack a request ID from one that has no lines left.
COUNTS = ("total", "cold", "lines")
COUNTED_SCHEMA = T.StructType([*MINUTES_SCHEMA.fields[:5], T.StructField("lines", T.LongType())])
FOLDS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    *COUNTED_SCHEMA.fields,
    T.StructField("broken", T.BooleanType()),
    T.StructField("v", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("cutoff", T.TimestampType()),
])


def _matching(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Semi or anti join on ``keys`` in which NULL equals NULL, as lines may lack a function name."""
    named = right.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(named, same, how)


def last_run(spark: SparkSession, store: str) -> tuple[int, object]:
    """Number and cut-off of the last completed run (-1 and None before the first)."""
    run = st.latest_version(spark, f"{store}/progress")
    if run < 0:
        return -1, None
    row = st.read_version(spark, f"{store}/progress", run, PROGRESS_SCHEMA).first()
    return run, row["cutoff"]


def _earlier_folds(spark: SparkSession, store: str, run: int) -> DataFrame:
    """What the runs before ``run`` counted, file by file.

    Fails for a store with runs but without this table: its broken files could not be withdrawn.
    """
    if run == 0:
        return spark.createDataFrame([], FOLDS_SCHEMA)
    return spark.read.schema(FOLDS_SCHEMA).parquet(f"{store}/folds").filter(F.col("v") < run)


def _added_up(counts: DataFrame) -> DataFrame:
    """Counts summed by minute key; lines without a function name have a key of their own."""
    return counts.groupBy(*KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def ingest_run(spark: SparkSession, landed: DataFrame, store: str, cutoff, run: int | None = None,
               stop_before_publish: bool = False) -> DataFrame:
    """One run over lines landed in (previous cut-off, ``cutoff``]; returns the changed keys.

    ``stop_before_publish`` ends the run after its first writes, the way a lost driver would;
    the next call with the same run number redoes it. A cut-off at or before the previous one has no
    new lines, so it leaves the store as it is.
    """
    prev_run, prev_cutoff = last_run(spark, store)
    if prev_cutoff is not None and cutoff <= prev_cutoff:
        return spark.createDataFrame([], "funcName string, day int, minute int")
    run = prev_run + 1 if run is None else run
    landed_ts = F.col("landed_at").cast("timestamp")
    new = landed.filter(landed_ts <= F.lit(cutoff).cast("timestamp"))
    if prev_cutoff is not None:
        new = new.filter(landed_ts > F.lit(prev_cutoff))

    earlier = _earlier_folds(spark, store, run)
    lines = typed_lines(new.withColumn("day", day_from_file_name("source_file"))).select("*", *typed_line_flags())
    broken = F.col("day").isNull() | F.col("missing_col") | F.col("bad_time") | F.col("bad_cost")
    folds = lines.groupBy("source_file", *KEY).agg(
        F.count("requestID").alias("total"), F.sum("is_cold").cast("bigint").alias("cold"),
        F.count(F.lit(1)).alias("lines"), F.bool_or(broken).alias("broken"))
    folds = st.write_version(folds, f"{store}/folds", run)
    prev_flags = st.read_version(spark, f"{store}/flags", run - 1, FLAGS_SCHEMA)
    flags = prev_flags.unionByName(folds.select("source_file", "broken")).groupBy("source_file").agg(
        F.bool_or("broken").alias("broken"))
    flags = st.write_version(flags, f"{store}/flags", run)
    if stop_before_publish:
        return spark.createDataFrame([], "funcName string, day int, minute int")

    newly_broken = flags.filter("broken").join(prev_flags.filter("broken"), "source_file", "left_anti")
    added = folds.join(flags.filter("broken"), "source_file", "left_anti").select(*KEY, *COUNTS)
    withdrawn = earlier.join(newly_broken, "source_file", "left_semi").select(*KEY, *[(-F.col(c)).alias(c) for c in COUNTS])
    changed = st.write_version(_added_up(added.unionByName(withdrawn)), f"{store}/changed", run)
    prev_minutes = st.read_version(spark, f"{store}/minutes", run - 1, COUNTED_SCHEMA)
    minutes = _added_up(prev_minutes.unionByName(changed)).filter("lines > 0")
    st.write_version(minutes.withColumn("cold_rate", ratio("cold", "total")), f"{store}/minutes", run)
    st.write_version(spark.createDataFrame([(run, cutoff)], PROGRESS_SCHEMA), f"{store}/progress", run)
    log.info("ingest run %d up to %s done", run, cutoff)
    return changed.select(*KEY)


FEATURE_PROGRESS = T.StructType([T.StructField("run", T.IntegerType())])


def feature_run(spark: SparkSession, store: str, run: int) -> DataFrame:
    """Rebuild the feature rows of the function-days changed since the last feature run, up to ``run``.

    Returns the whole feature table.
    """
    prev_done = st.latest_version(spark, f"{store}/feature_progress")
    if prev_done < run:
        minutes = st.read_version(spark, f"{store}/minutes", run, MINUTES_SCHEMA)
        changed = spark.createDataFrame([], T.StructType(list(MINUTES_SCHEMA.fields[:3])))
        for missed in range(prev_done + 1, run + 1):
            changed = changed.union(st.read_version(spark, f"{store}/changed", missed, changed.schema))
        days = st.write_version(changed.select("funcName", "day").distinct(), f"{store}/feature_days", run)
        rebuilt = build_feature_table(_matching(minutes, days, ("funcName", "day"), "left_semi"), ("funcName",))
        st.write_version(rebuilt.select(*FUNCTION_FEATURE_COLUMNS), f"{store}/features", run)
        st.write_version(spark.createDataFrame([(run,)], FEATURE_PROGRESS), f"{store}/feature_progress", run)
    return stored_features(spark, store)


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """The feature table: each function-day as the last completed run that rebuilt it left it."""
    done = st.latest_version(spark, f"{store}/feature_progress")
    rebuilt = spark.read.parquet(f"{store}/feature_days").filter(F.col("v") <= done)
    current = rebuilt.groupBy("funcName", "day").agg(F.max("v").alias("v"))
    features = spark.read.parquet(f"{store}/features")
    return _matching(features, current, ("funcName", "day", "v"), "left_semi").select(*FUNCTION_FEATURE_COLUMNS)


def cutoffs(landed: DataFrame, runs: int) -> list:
    """Run cut-offs at landing-time quantiles, the last one at the latest landing."""
    key = F.unix_micros(F.col("landed_at").cast("timestamp"))
    probs = [i / runs for i in range(1, runs)]
    cuts = landed.select(key.alias("k")).approxQuantile("k", probs, 0.001)
    last = landed.agg(F.max(key)).first()[0]
    from datetime import datetime, timezone

    return [datetime.fromtimestamp(c / 1e6, tz=timezone.utc).replace(tzinfo=None) for c in [*cuts, last]]


def run_all(spark: SparkSession, tables_dir: str, runs: int = 4, store: str | None = None) -> str:
    """Catch the store up with the landed trace in ``runs`` runs; one run is interrupted and redone."""
    landed = tables.requests(spark, tables_dir)
    store = store or fresh_path(spark, "incremental")
    for i, cut in enumerate(cutoffs(landed, runs)):
        if i == 1:
            ingest_run(spark, landed, store, cut, stop_before_publish=True)
        ingest_run(spark, landed, store, cut)
        done, _ = last_run(spark, store)
        feature_run(spark, store, done)
    return store


def ingest_trace_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-function minute table kept current over several runs, one of them restarted."""
    store = run_all(spark, tables_dir)
    run, _ = last_run(spark, store)
    return st.read_version(spark, f"{store}/minutes", run, MINUTES_SCHEMA)


def feature_table_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-function feature table kept current by rebuilding only changed function-days."""
    store = run_all(spark, tables_dir)
    return stored_features(spark, store)
