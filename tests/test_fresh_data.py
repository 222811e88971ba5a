"""Jobs see files that landed since the last call, and restarts neither lose nor repeat lines."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from minutewise.functions.columns import is_bad_number, is_finite_number
from minutewise.operators.rollup import normalized_runtime
from minutewise.plans import incremental, ingest
from minutewise.plans.ingest_sql import FEATURE_TABLE_BY_FUNCTION_SQL
from minutewise.sources import trace
from minutewise.session import shared_dir
from minutewise.streaming import state
from oracle import assert_same


def test_a_file_that_lands_between_two_calls_counts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/requests.parquet")
    kept = [r.source_file for r in trace.file_verdicts(lines).filter("kept").orderBy("source_file").limit(2).collect()]
    for i, name in enumerate(kept):
        lines.filter(F.col("source_file") == name).write.mode("append").parquet(f"{tmp_path}/requests.parquet")
        total = ingest.trace_overview(spark, str(tmp_path)).first()
        expected = lines.filter(F.col("source_file").isin(kept[:i + 1])).agg(F.count("requestID")).first()[0]
        assert expected in total.asDict().values()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_every_rejected_file_is_reported(spark, tmp_path):
    rows = [(f"a/day_{i}.csv", i, 1, i == 0, None if i == 0 else "bad_time") for i in range(150)]
    verdicts = spark.createDataFrame(rows, "source_file string, day int, rows long, kept boolean, reason string")
    assert trace.kept_files(verdicts).count() == 1
    written = spark.read.parquet(f"{shared_dir(spark)}/minutewise/{trace.VERDICT_TABLE}-*")
    assert written.filter("reason = 'bad_time' AND source_file LIKE 'a/day_%'").select("source_file").distinct().count() >= 149


def test_a_second_catch_up_changes_nothing(spark, sf001):
    store = incremental.run_all(spark, sf001, runs=2)

    def total():
        run, _ = incremental.last_run(spark, store)
        return run, state.read_version(spark, f"{store}/minutes", run, incremental.MINUTES_SCHEMA).agg(F.sum("total")).first()[0]

    before = total()
    incremental.run_all(spark, sf001, runs=2, store=store)
    assert total() == before


def test_features_catch_up_with_all_ingest_runs(spark, sf001, tmp_path):
    landed = incremental.tables.requests(spark, sf001)
    cuts = incremental.cutoffs(landed, 3)
    store = f"{tmp_path}/store"
    for cut in cuts:
        incremental.ingest_run(spark, landed, store, cut)
    run, _ = incremental.last_run(spark, store)
    features = incremental.feature_run(spark, store, run)
    assert_same(features.select(*ingest.FUNCTION_FEATURE_COLUMNS), sf001, FEATURE_TABLE_BY_FUNCTION_SQL)


def test_unreadable_state_is_an_error(spark, tmp_path):
    schema = incremental.FLAGS_SCHEMA
    assert state.read_version(spark, f"{tmp_path}/none", 3, schema).count() == 0
    broken = tmp_path / "v=000000000003"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        state.read_version(spark, str(tmp_path), 3, schema).count()


def test_numbers_and_runtimes(spark):
    texts = ["1", "-0.5", " 2.5e3 ", ".5", "nan", "5d", "1d", "Infinity", "timeout", "NaN", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        is_finite_number("t").alias("good"), is_bad_number("t").alias("bad")).collect()
    assert [r.good for r in rows] == [True] * 4 + [False] * 7
    assert [r.bad for r in rows] == [False] * 4 + [True] * 5 + [False] * 2
    runtimes = spark.createDataFrame([("Python3.9\t",), ("\n python3.9 ",), (" \t",), (None,)], "runtime string")
    assert [r[0] for r in runtimes.select(normalized_runtime()).collect()] == ["python3.9", "python3.9", "unknown", "unknown"]


def test_csv_files_with_other_columns_and_line_breaks(spark, tmp_path):
    """Made-up trace files: columns in another order, unlisted ones, and a stack trace over two lines."""
    extra = ",".join(f"x{i}" for i in range(20))
    for folder, text in (("a/r1", f'{extra},requestID,time,errorMessage,deployDependencyCost\n{"," * 19},q1,60,"line one\nline, ""two""",1.5\n'),
                         ("b/r1", "time,deployDependencyCost,requestID,region\n120,0,q2,eu\n")):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "day_0.csv").write_text(text)
    landed = trace.read_trace_csv(spark, str(tmp_path))
    rows = {r.requestID: r for r in landed.collect()}
    assert rows["q1"].errorMessage == 'line one\nline, "two"' and rows["q1"].deployDependencyCost == "1.5"
    assert len({r.source_file for r in rows.values()}) == 2
    assert {(r.requestID, r.minute, r.is_cold) for r in trace.typed_trace(landed).collect()} == {("q1", 1, 1), ("q2", 2, 0)}
