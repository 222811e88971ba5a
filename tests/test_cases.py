"""Hand-worked cases on small rows built here, including odd rows (nulls, repeats, junk)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from minutewise.config import ADAPTIVE, FIXED_THRESHOLD, NO_WARMING
from minutewise.operators import configuration as cfg
from minutewise.operators import features as feat
from minutewise.operators import metrics as mt
from minutewise.operators import policy as pol
from minutewise.operators import rollup
from minutewise.operators.training_log import select_checkpoint
from minutewise.sources import trace as tr

LANDED = ("source_file string, file_header string, time string, requestID string, funcName string, "
          "podID string, userID bigint, deployDependencyCost string, runtimeMs double, errorMessage string, "
          "landed_at timestamp")
HEADER = "time,requestID,funcName,podID,userID,deployDependencyCost,runtimeMs,errorMessage"
T0 = dt.datetime(2026, 3, 1)


def line(path, time, rid, cost, header=HEADER, fn="f", err=None):
    return (path, header, time, rid, fn, "p", 1, cost, 1.0, err, T0)


@pytest.fixture(scope="module")
def landed(spark):
    # Made-up trace lines, with deliberately broken files: no day in the name, a missing time,
    # junk cost text and a header without requestID.
    rows = [
        line("c/day_0.csv", "0", "a", "0"),
        line("c/day_0.csv", "59.9", "b", "0.2"),
        line("c/day_0.csv", "60", "c", ""),
        line("c/day_0.csv", "61", None, "0.5"),
        line("c/day_0.csv", "-1", "d", "-1"),
        line("c/day_0.csv", "180", None, "0"),
        line("c/day_0.csv", "240", None, "1"),
        line("c/day_0.csv", "240", None, "1"),  # exact repeat, counted twice
        line("c/day_x.csv", "5", "e", "1"),
        line("c/day_3.csv", "5", "e", "1"),
        line("c/day_3.csv", "NA", "e", "1"),
        line("c/day_4.csv", "5", "e", "timeout"),
        line("c/day_5.csv", "5", "e", "1", header="time,funcName,deployDependencyCost"),
        line("d/day_06.csv", "86460", "g", "NaN"),
        line("d/day_6.csv", "60", "h", "2"),
    ]
    return spark.createDataFrame(rows, LANDED)


def test_file_verdicts(landed):
    got = {r["source_file"]: (r["day"], r["rows"], r["kept"], r["reason"]) for r in tr.file_verdicts(landed).collect()}
    assert got["c/day_0.csv"] == (0, 8, True, None)
    assert got["c/day_x.csv"] == (None, 1, False, "bad_name")
    assert got["c/day_3.csv"][2:] == (False, "bad_time")
    assert got["c/day_4.csv"][2:] == (False, "bad_cost")
    assert got["c/day_5.csv"][2:] == (False, "missing_column")
    assert got["d/day_06.csv"] == (6, 1, True, None)


def test_minute_rollup_edges(landed):
    typed = tr.typed_lines(tr.kept_lines(landed))
    got = {(r["day"], r["minute"]): (r["total"], r["cold"], r["cold_rate"]) for r in rollup.minute_rollup(typed).collect()}
    assert got[(0, 0)] == (2, 1, 0.5)
    assert got[(0, 1)] == (1, 1, 1.0)
    assert got[(0, 3)] == (0, 0, None)
    assert got[(0, 4)] == (0, 2, None)
    assert got[(0, 1439)] == (1, 0, 0.0)
    # both spellings of day 6 merge; a time past midnight wraps inside the file's day
    assert got[(6, 1)] == (2, 1, 0.5)
    assert set(got) == {(0, 0), (0, 1), (0, 3), (0, 4), (0, 1439), (6, 1)}


def test_cluster_is_the_folder(landed):
    typed = rollup.with_cluster(tr.typed_lines(tr.kept_lines(landed)))
    got = {r["cluster"] for r in rollup.minute_rollup(typed, ("cluster",)).collect()}
    assert got == {"c", "d"}


@pytest.mark.parametrize("keys", [(), ("funcName",), ("cluster",)])
def test_one_scan_rollup_equals_the_line_rollup(landed, keys):
    typed = tr.typed_lines(tr.kept_lines(landed))
    if "cluster" in keys:
        typed = rollup.with_cluster(typed)
    want = rollup.minute_rollup(typed, keys)
    got = rollup.kept_minute_rollup(landed, keys)
    assert got.schema == want.schema
    assert sorted(got.collect()) == sorted(want.collect())


def test_rollup_of_some_days(landed):
    whole = rollup.kept_minute_rollup(landed).filter("day = 6").collect()
    assert rollup.kept_minute_rollup(landed, days=[6]).collect() == whole
    # day 4 has only a rejected file, but other days have kept ones
    assert rollup.kept_minute_rollup(landed, days=[4]).count() == 0
    with pytest.raises(tr.NoTraceFileKept):
        rollup.kept_minute_rollup(landed.filter(F.col("source_file") == "c/day_4.csv"), days=[4])


def test_no_kept_file_is_an_error(spark, landed):
    with pytest.raises(tr.NoTraceFileKept):
        tr.kept_lines(landed.filter(F.col("source_file") == "c/day_x.csv"))


def minutes_frame(spark, rows, day=0):
    data = [(day, m, t, c, (c / t) if t else None) for m, t, c in rows]
    return spark.createDataFrame(data, "day int, minute int, total bigint, cold bigint, cold_rate double")


def test_rolling_and_lags_over_a_gap(spark):
    rows = [(0, 2, 0), (1, 4, 1), (2, 6, 3), (10, 8, 2), (11, 10, 5), (12, 12, 3)]
    mins = minutes_frame(spark, rows).unionByName(minutes_frame(spark, rows, day=1))
    got = feat.feature_frame(mins).filter("day = 0").orderBy("minute").collect()
    assert [r["roll_mean_5"] for r in got] == [2, 3, 4, 5, 6, 8]
    assert [round(r["roll_std_5"], 6) for r in got] == [0, 1.414214, 2, 2.581989, 3.162278, 3.162278]
    assert [round(r["roll_cold_5"], 6) for r in got] == [0, 0.5, 1.333333, 1.5, 2.2, 2.8]
    assert [r["lag_total_1"] for r in got] == [0, 2, 4, 6, 8, 10]
    assert [r["trend_5"] for r in got] == [2, 4, 6, 8, 10, 10]
    assert got[0]["total_norm"] == pytest.approx(2 / 7.000001)
    day1 = feat.feature_frame(mins).filter("day = 1").orderBy("minute").collect()
    assert [r["roll_std_5"] for r in day1] == [r["roll_std_5"] for r in got]


def test_calendar(spark):
    df = spark.createDataFrame([(0, 539), (1, 540), (8, 1079), (8, 1080)], "day int, minute int")
    got = df.select(*[c.alias(n) for n, c in feat.calendar_columns().items()]).collect()
    assert [r["is_business"] for r in got] == [0, 1, 1, 0]
    assert [r["day_of_week"] for r in got] == [6, 0, 0, 0]


def test_labels_at_the_edges_of_a_day(spark):
    rates = [0, 1, 1, 0, 0, 0, 0.25, 0.5]
    data = [(0, i, 4, int(r * 4), float(r)) for i, r in enumerate(rates)]
    mins = spark.createDataFrame(data, "day int, minute int, total bigint, cold bigint, cold_rate double")
    got = feat.horizon_labels(mins).orderBy("minute").collect()
    assert [r["target_1min"] for r in got] == [1, 1, 0, 0, 0, 0, 1, 0]
    assert [r["target_5min"] for r in got] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert [r["target_15min"] for r in got] == [0] * 8


def test_null_rate_rows_stay_in_frames_and_drop_last(spark):
    rows = [(0, 2, 1), (1, 0, 0), (2, 4, 2)]
    out = feat.build_feature_table(minutes_frame(spark, rows)).orderBy("minute").collect()
    assert [r["minute"] for r in out] == [0, 2]
    assert out[1]["roll_mean_5"] == pytest.approx(2.0)
    assert out[1]["lag_total_1"] == 0.0


def test_auc_with_a_tie_and_metrics(spark):
    rows = [(0.9, 1), (0.8, 0), (0.5, 1), (0.5, 0), (0.3, 1), (0.1, 0)]
    df = spark.createDataFrame(rows, "prob double, actual int")
    auc = mt.roc_auc(df, "actual", "prob").first()
    assert auc["auc"] == pytest.approx(11 / 18) and auc["rows"] == 6 and auc["positives"] == 3
    assert mt.approx_roc_auc(df, "actual", "prob").first()["auc"] == pytest.approx(11 / 18)
    m = mt.classification_metrics(df, "actual", "prob").first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 2, 1, 1)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(2 / 3)
    assert m["f1"] == pytest.approx(4 / 7)
    one_class = spark.createDataFrame([(0.2, 1), (0.4, 1)], "prob double, actual int")
    assert mt.roc_auc(one_class, "actual", "prob").first()["auc"] is None


def test_auc_is_exact_across_score_buckets(spark):
    import random
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 3), int(rnd.random() < 0.4)) for _ in range(500)]
    df = spark.createDataFrame(rows, "prob double, actual int")
    pos = [p for p, a in rows if a == 1]
    neg = [p for p, a in rows if a == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    for buckets in (1, 7, 4096):
        assert mt.roc_auc(df, "actual", "prob", buckets=buckets).first()["auc"] == pytest.approx(want)


def test_roc_points_thinning(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 0), (0.5, 1)]
    df = spark.createDataFrame(rows, "prob double, actual int")
    got = sorted(((r["threshold"] if r["threshold"] is not None else 2.0), r["fpr"], r["tpr"])
                 for r in mt.roc_points(df, "actual", "prob").collect())
    # origin, 0.9 (first), 0.8 (slope changes after it), 0.6 (changes after), 0.5 (last)
    assert [g[0] for g in got] == [0.5, 0.6, 0.8, 0.9, 2.0]


def controller_case(probs_actuals):
    t, w, _ = pol.run_controller([p for p, _ in probs_actuals], [a for _, a in probs_actuals])
    return list(t), list(w)


def test_controller_cases():
    t, w = controller_case([(0.9, 0)] * 25)
    assert all(x == pytest.approx(0.5) for x in t[:9]) and t[9] == pytest.approx(0.53)
    assert t[19] == pytest.approx(0.83) and all(x == pytest.approx(0.85) for x in t[20:]) and all(w)
    t, w = controller_case([(0.1, 1)] * 25)
    assert t[9] == pytest.approx(0.47) and t[19] == pytest.approx(0.17)
    assert all(x == pytest.approx(0.15) for x in t[20:]) and not any(w)
    t, w = controller_case([(0.9, 0), (0.1, 1)] * 5)
    assert t[9] == pytest.approx(0.53) and w == [1, 0] * 5
    t, w = controller_case([(0.45, 1)] * 12)
    assert [round(x, 9) for x in t[9:]] == [0.47, 0.44, 0.41] and w == [0] * 11 + [1]


def test_controller_ignores_day_and_batch_boundaries(spark):
    rows = [("f", d, m, 0.45 + 0.01 * (i % 7), i % 3 == 0) for i, (d, m) in
            enumerate([(d, m) for d in (25, 26) for m in range(20)])]
    df = spark.createDataFrame([(f, d, m, p, int(a)) for f, d, m, p, a in rows],
                               "funcName string, day int, minute int, prob double, actual int")
    whole = pol.adaptive_threshold(df).orderBy("day", "minute").collect()
    t, w = controller_case([(p, int(a)) for _, _, _, p, a in rows])
    assert [r["warmed"] for r in whole] == w
    first, second = rows[:13], rows[13:]
    t1, w1, state = pol.run_controller([r[3] for r in first], [int(r[4]) for r in first])
    t2, w2, _ = pol.run_controller([r[3] for r in second], [int(r[4]) for r in second], state)
    assert list(w1) + list(w2) == w and [round(x, 12) for x in list(t1) + list(t2)] == [round(x, 12) for x in t]


def test_functions_never_affect_each_other(spark):
    base = [("a", 25, m, 0.9, 0) for m in range(15)]
    other = [("b", 25, m, 0.1, 1) for m in range(15)]
    df = spark.createDataFrame(base + other, "funcName string, day int, minute int, prob double, actual int")
    alone = pol.adaptive_threshold(spark.createDataFrame(base, df.schema)).orderBy("minute").collect()
    mixed = pol.adaptive_threshold(df).filter("funcName = 'a'").orderBy("minute").collect()
    assert [r["threshold"] for r in alone] == [r["threshold"] for r in mixed]


def test_checkpoint_choice(spark):
    aucs = [0.6, 0.8, 0.85, 0.5, 0.5, 0.99]
    hist = spark.createDataFrame([("r", e + 1, a) for e, a in enumerate(aucs)] + [("r", 2, 0.8)],
                                 "run_id string, epoch int, val_auc double")
    got = select_checkpoint(hist, patience=2).first()
    assert (got["epochs"], got["best_epoch"], got["stop_epoch"]) == (6, 3, 5)
    assert got["best_auc"] == pytest.approx(0.75)


def test_summary_arithmetic(spark):
    # Made-up decisions of three strategies over the same ten minutes, eight of which ran cold.
    def rows(strategy, warmed, missed, rest):
        return [(strategy, 1, 0)] * warmed + [(strategy, 0, 1)] * missed + [(strategy, 0, 0)] * rest
    data = rows(NO_WARMING, 0, 8, 2) + rows(FIXED_THRESHOLD, 7, 2, 1) + rows(ADAPTIVE, 5, 4, 1)
    trace = spark.createDataFrame(data, "strategy string, warmed int, cold_start int")
    got = {r["strategy"]: (r["cold_start_rate"], r["warmings"], r["reduction"]) for r in pol.policy_summary(trace).collect()}
    assert got[NO_WARMING] == pytest.approx((0.8, 0, 0))
    assert got[FIXED_THRESHOLD] == pytest.approx((0.2, 7, 0.75))
    assert got[ADAPTIVE] == pytest.approx((0.4, 5, 0.5))


def test_csv_round_trip_binds_columns_by_name(spark, tmp_path):
    # Made-up trace files; day_x.csv is deliberately misnamed.
    folder = tmp_path / "r1"
    folder.mkdir()
    (folder / "day_0.csv").write_text("time,requestID,deployDependencyCost\n0,a,0\n59.9,b,0.2\n60,c,\n61,,0.5\n")
    (folder / "day_1.csv").write_text("deployDependencyCost,time,requestID\n0.3,10,x\n,20,y\n")
    (folder / "day_x.csv").write_text("time,requestID,deployDependencyCost\n1,q,1\n")
    landed = tr.read_trace_csv(spark, str(tmp_path))
    report = {r["source_file"].rpartition(f"{tmp_path}/")[2]: r["reason"] for r in tr.file_verdicts(landed).collect()}
    assert report == {"r1/day_0.csv": None, "r1/day_1.csv": None, "r1/day_x.csv": "bad_name"}
    typed = tr.typed_lines(tr.kept_lines(landed))
    got = {(r["day"], r["minute"]): (r["total"], r["cold"]) for r in rollup.minute_rollup(typed).collect()}
    assert got == {(0, 0): (2, 1), (0, 1): (1, 1), (1, 0): (2, 1)}


def test_missing_request_ids_in_csv_files_are_no_requests(spark, tmp_path):
    # Made-up trace file with every token for a missing value.
    (tmp_path / "day_0.csv").write_text("zone,requestID,time,deployDependencyCost\na,r1,0,0\na,NA,1,0\na,null,2,1\na,NaN,3,0\na,,4,0\n")
    row = rollup.kept_minute_rollup(tr.read_trace_csv(spark, str(tmp_path))).first()
    assert (row.day, row.minute, row.total, row.cold) == (0, 0, 1, 1)


def test_empty_request_ids_count_as_one_value(spark):
    rows = [line("c/day_0.csv", "0", rid, "0") for rid in ("", "a", "a", None)] + [line("c/day_1.csv", "0", None, "0")]
    got = rollup.approx_distinct_requests(spark.createDataFrame(rows, LANDED)).collect()
    assert {r.day: (r.lines, r.distinct_ids) for r in got} == {0: (4, 2), 1: (1, 0)}


def test_time_order_runs_on_across_days(spark):
    rows = [("a", 3, 5), ("a", 1, 9), ("a", 1, 2), ("a", 2, 0), ("b", 2, 7), (None, 1, 1), (None, 4, 0)]
    frame = spark.createDataFrame(rows, "funcName string, day int, minute int")
    got = {tuple(r)[:3]: r.position for r in feat.time_order(frame, ("funcName",)).collect()}
    assert got == {("a", 1, 2): 0, ("a", 1, 9): 1, ("a", 2, 0): 2, ("a", 3, 5): 3, ("b", 2, 7): 0, (None, 1, 1): 0, (None, 4, 0): 1}
    whole = {tuple(r)[1:3]: r.position for r in feat.time_order(frame.where("funcName = 'a'")).collect()}
    assert whole == {(1, 2): 0, (1, 9): 1, (2, 0): 2, (3, 5): 3}


@pytest.fixture(scope="module")
def configured(spark):
    # Made-up lines and catalog rows; the error texts stand in for real stack traces.
    rows = [
        line("c/day_1.csv", "0", "a", "1", fn="k", err="Traceback: boom"),
        line("c/day_1.csv", "30", "b", "0", fn="k", err="boom"),
        line("c/day_1.csv", "30", "c", "2", fn="k", err="NA"),
        line("c/day_1.csv", "100", None, "1", fn="k"),
        line("c/day_1.csv", "160", "d", "0.5", fn="k"),
        line("c/day_2.csv", "5", "e", "0", fn="k"),
        line("c/day_2.csv", "-10", "f", "1", fn="k"),
        line("c/day_1.csv", "0", "g", "1", fn=None),
        line("c/day_1.csv", "500", "h", "1", fn=None),
        line("c/day_1.csv", "10", "i", "", fn="u"),
    ]
    landed = spark.createDataFrame(rows, LANDED)
    catalog = spark.createDataFrame(
        [("k", "PYTHON3.9 ", 128, 60), ("z", "node18", 256, 120)],
        "funcName string, runtime string, memoryMB int, keepAliveSec int")
    return landed, catalog


@pytest.mark.parametrize("bucket_seconds", [1, 60, 864000])
def test_keepalive_gaps(configured, bucket_seconds):
    landed, catalog = configured
    got = {r["funcName"]: r.asDict() for r in cfg.keepalive_gap_analysis(landed, catalog, bucket_seconds=bucket_seconds).collect()}
    assert set(got) == {"k", None, "u"}
    k = got["k"]
    # day 1 instants 0, 30 (two lines), 100, 160; day 2 at 5 and at -10, which wraps to 86390
    assert (k["keepAliveSec"], k["requests"], k["cold"], k["instants"]) == (60, 6, 5, 6)
    assert k["max_gap_sec"] == 86385.0
    # gaps of 70, 86245 and 86385 exceed 60; a gap of exactly 60 is still warm
    assert (k["idle_gaps"], k["cold_first"], k["cold_after_idle"], k["cold_within_keepalive"]) == (3, 1, 2, 2)
    assert k["avoidable_share"] == pytest.approx(0.4)
    unnamed = got[None]
    assert (unnamed["requests"], unnamed["cold"], unnamed["instants"], unnamed["max_gap_sec"]) == (2, 2, 2, 500.0)
    assert (unnamed["keepAliveSec"], unnamed["idle_gaps"], unnamed["cold_after_idle"], unnamed["avoidable_share"]) == (
        None, None, None, None)
    assert unnamed["cold_first"] == 1
    assert (got["u"]["instants"], got["u"]["max_gap_sec"], got["u"]["cold_first"]) == (1, None, 0)


def test_error_rate_by_cold_start(configured):
    landed, _ = configured
    got = {(r["funcName"], r["day"]): r for r in cfg.error_rate_by_cold_start(landed).collect()}
    day1 = got[("k", 1)]
    # the line without a request ID is not a request; 'NA' is a missing error, not a failure
    assert (day1["cold_requests"], day1["cold_errors"], day1["warm_requests"], day1["warm_errors"]) == (3, 1, 1, 1)
    assert day1["cold_error_rate"] == pytest.approx(1 / 3)
    assert day1["warm_error_rate"] == 1.0
    day2 = got[("k", 2)]
    assert (day2["cold_requests"], day2["cold_errors"], day2["cold_error_rate"]) == (1, 0, 0.0)
    assert got[("u", 1)]["cold_error_rate"] is None


def test_cold_start_cost_by_memory(configured):
    landed, catalog = configured
    got = {(r["runtime"], r["memoryMB"]): r for r in cfg.cold_start_cost_by_memory(landed, catalog).collect()}
    assert set(got) == {("python3.9", 128), ("unknown", None)}
    k = got[("python3.9", 128)]
    assert (k["functions"], k["requests"], k["cold"]) == (1, 6, 5)
    assert k["deploy_seconds"] == pytest.approx(5.5)
    assert k["mean_deploy_seconds"] == pytest.approx(1.1)
    rest = got[("unknown", None)]
    # the unnamed function is not a distinct name, but its lines still count
    assert (rest["functions"], rest["requests"], rest["cold"], rest["deploy_seconds"]) == (1, 3, 2, 2.0)


def test_container_load(spark):
    def pod_line(path, time, rid, cost, pod):
        return (path, HEADER, time, rid, "f", pod, 1, cost, 1.0, None, T0)

    rows = [
        pod_line("c1/day_1.csv", "0", "a", "1", "p0"),
        pod_line("c1/day_1.csv", "5", "b", "0", "p0"),
        pod_line("c1/day_1.csv", "9", None, "0", "p0"),
        # the same pod name in another cluster is another container
        pod_line("c2/day_1.csv", "7", "c", "2", "p0"),
        pod_line("c2/day_1.csv", "8", "d", "0", "NA"),
        pod_line("c2/day_1.csv", "8", "e", "1", None),
    ]
    (r,) = rollup.container_load(spark.createDataFrame(rows, LANDED)).collect()
    assert (r["funcName"], r["day"], r["containers"], r["requests"], r["cold"]) == ("f", 1, 2, 5, 3)
    # placed: c1/p0 has 2 requests (one line lacks an ID), c2/p0 has 1; 2 placed cold lines
    assert r["requests_per_container"] == 1.5
    assert r["max_container_requests"] == 2
    assert r["cold_per_container"] == 1.0
    assert r["unplaced_lines"] == 2


def test_cold_runtime_penalty(spark):
    def timed(time, rid, cost, ms, fn="f"):
        return ("c/day_1.csv", HEADER, time, rid, fn, "p", 1, cost, ms, None, T0)

    rows = [
        timed("0", "a", "1", 300.0),
        timed("1", "b", "2", 500.0),
        timed("2", "c", "1", None),  # counted as a request, not in the mean
        timed("3", None, "1", 9000.0),  # no request ID: not a request
        timed("4", "d", "0", 100.0),
        timed("5", "e", "", 150.0, fn="g"),
    ]
    got = {r["funcName"]: r for r in cfg.cold_runtime_penalty(spark.createDataFrame(rows, LANDED)).collect()}
    f = got["f"]
    assert (f["cold_requests"], f["warm_requests"]) == (3, 1)
    assert (f["mean_cold_runtime_ms"], f["mean_warm_runtime_ms"], f["penalty_ms"]) == (400.0, 100.0, 300.0)
    g = got["g"]
    assert (g["cold_requests"], g["mean_cold_runtime_ms"], g["penalty_ms"]) == (0, None, None)


def test_high_cold_streaks(spark):
    # minute, total, cold for function f: minute 2 sits exactly at the threshold; run 3-6; minute 7
    # has no row, which breaks the run; run 8-10; minute 12 has no requests (NULL rate); run 13
    f_rows = [(2, 4, 1), (3, 4, 2), (4, 2, 2), (5, 1, 1), (6, 2, 1), (8, 2, 1), (9, 2, 2), (10, 3, 3),
              (11, 4, 0), (12, 0, 0), (13, 1, 1)]
    # function h: two runs of equal length, the earlier one is reported
    h_rows = [(0, 1, 1), (1, 1, 1), (2, 1, 0), (5, 1, 1), (6, 1, 1)]
    frames = [minutes_frame(spark, f_rows, day=2).withColumn("funcName", F.lit("f")),
              minutes_frame(spark, h_rows, day=2).withColumn("funcName", F.lit("h")),
              minutes_frame(spark, [(0, 1, 0)], day=2).withColumn("funcName", F.lit("g"))]
    m = frames[0].unionByName(frames[1]).unionByName(frames[2])
    got = {r["funcName"]: r for r in rollup.high_cold_streaks(m).collect()}
    assert set(got) == {"f", "h"}
    f = got["f"]
    assert (f["day"], f["streaks"], f["high_minutes"], f["longest_streak"], f["longest_start"]) == (2, 3, 8, 4, 3)
    h = got["h"]
    assert (h["streaks"], h["high_minutes"], h["longest_streak"], h["longest_start"]) == (2, 4, 2, 0)


def test_keepalive_what_if(configured):
    landed, catalog = configured
    got = {(r["funcName"], r["multiple"]): r for r in cfg.keepalive_what_if(landed, catalog).collect()}
    # only k has a keep-alive (60 s); its gaps are 30, 70, 60, 86245 and 86385 after the first arrival
    assert {f for f, _ in got} == {"k"}
    one, two, ten = got[("k", 1)], got[("k", 2)], got[("k", 10)]
    assert (one["keepalive_sec"], one["instants"], one["idle_arrivals"], one["cold_lines"]) == (60, 6, 4, 3)
    # at 120 s the 70 s gap stays warm
    assert (two["idle_arrivals"], two["cold_lines"]) == (3, 2)
    assert ten["idle_arrivals"] == 3 and ten["idle_share"] == pytest.approx(0.5)
