"""Incremental upkeep ends equal to the batch jobs, whatever the run boundaries and restarts."""

from datetime import datetime

from minutewise.operators.features import build_feature_table
from minutewise.operators.rollup import kept_minute_rollup
from minutewise.plans import incremental
from minutewise.plans import ingest_sql as sql
from oracle import assert_same


def test_incremental_minutes_and_features_equal_batch(spark, sf001):
    store = incremental.run_all(spark, sf001, runs=4)
    run, _ = incremental.last_run(spark, store)
    minutes = incremental.st.read_version(spark, f"{store}/minutes", run, incremental.MINUTES_SCHEMA)
    assert_same(minutes, sf001, sql.MINUTE_ROLLUP_BY_FUNCTION_SQL)
    assert_same(incremental.stored_features(spark, store), sf001, sql.FEATURE_TABLE_BY_FUNCTION_SQL)


def test_broken_file_contributions_are_withdrawn(spark, sf001):
    # day_12 has a missing time only in some line; runs that see its good lines first must
    # later withdraw them.
    store = incremental.run_all(spark, sf001, runs=6)
    run, _ = incremental.last_run(spark, store)
    minutes = incremental.st.read_version(spark, f"{store}/minutes", run, incremental.MINUTES_SCHEMA)
    assert minutes.filter("day = 12").count() == 0


def test_only_changed_function_days_are_rewritten(spark, tmp_path):
    # Made-up lines: day 1 lands first, then day 2 and a line without a function name.
    def landed(rows):
        return spark.createDataFrame(
            [(f"c/day_{day}.csv", "time,requestID,deployDependencyCost", str(minute * 60), f"r{day}-{minute}", name, cost, at)
             for day, minute, name, cost, at in rows],
            "source_file string, file_header string, time string, requestID string, funcName string, "
            "deployDependencyCost string, landed_at timestamp")

    first, second = datetime(2026, 3, 2), datetime(2026, 3, 3)
    lines = landed([(1, m, "f", "1", first) for m in range(5)] + [(2, m, "f", "0", second) for m in range(5)]
                   + [(2, m, None, "0", second) for m in range(5)])
    store = f"{tmp_path}/store"
    for run, cut in enumerate((first, second)):
        incremental.ingest_run(spark, lines, store, cut)
        features = incremental.feature_run(spark, store, run)
    written = spark.read.parquet(f"{store}/features").groupBy("v", "funcName", "day").count().drop("count")
    assert {tuple(r) for r in written.collect()} == {(0, "f", 1), (1, "f", 2), (1, None, 2)}
    batch = build_feature_table(kept_minute_rollup(lines, ("funcName",)), ("funcName",)).select(*features.columns)
    assert sorted(map(str, features.collect())) == sorted(map(str, batch.collect()))


def landed_lines(spark, rows):
    """Made-up trace lines of (file, time, request ID, landing time), all cold starts of one function."""
    return spark.createDataFrame(
        [(name, "time,requestID,deployDependencyCost", time, request, "f", "1", at) for name, time, request, at in rows],
        "source_file string, file_header string, time string, requestID string, funcName string, "
        "deployDependencyCost string, landed_at timestamp")


def test_every_attempt_at_a_run_reads_the_landed_lines_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    first, second = datetime(2026, 3, 2), datetime(2026, 3, 3)
    lines = landed_lines(spark, [("c/day_1.csv", str(60 * m), f"r{m}", at) for m in range(10) for at in (first, second)])
    landed, store = lines.mapInArrow(counted, lines.schema), f"{tmp_path}/store"
    incremental.ingest_run(spark, landed, store, first)
    assert read.value == 20
    incremental.ingest_run(spark, landed, store, second, stop_before_publish=True)
    assert read.value == 40
    incremental.ingest_run(spark, landed, store, second)
    assert read.value == 60
    minutes = incremental.st.read_version(spark, f"{store}/minutes", 1, incremental.MINUTES_SCHEMA)
    assert {tuple(r) for r in minutes.collect()} == {("f", 1, m, 2, 2, 1.0) for m in range(10)}


def test_withdrawn_files_take_only_their_own_lines_along(spark, tmp_path):
    first, second, third = (datetime(2026, 3, d) for d in (2, 3, 4))
    lines = landed_lines(spark, [
        ("a/day_1.csv", "0", "r1", first), ("a/day_1.csv", "60", "r2", first), ("b/day_1.csv", "0", None, first),
        ("b/day_1.csv", "120", "r3", first), ("a/day_1.csv", "no number", "r4", second),
        ("a/day_1.csv", "180", "r5", third), ("b/day_1.csv", "120", "r6", third)])
    changed = []
    for run, cut in enumerate((first, second, third)):
        keys = incremental.ingest_run(spark, lines, f"{tmp_path}/store", cut)
        changed.append({r["minute"] for r in keys.collect()})
        minutes = incremental.st.read_version(spark, f"{tmp_path}/store/minutes", run, incremental.MINUTES_SCHEMA)
    # Minute 0 keeps a line without a request ID, minute 1 has no line left.
    assert {tuple(r) for r in minutes.collect()} == {("f", 1, 0, 0, 1, None), ("f", 1, 2, 2, 2, 1.0)}
    assert changed == [{0, 1, 2}, {0, 1}, {2}]
