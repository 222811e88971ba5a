"""Dataset jobs against reference SQL, hand-worked window and scaling cases, and network scoring."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutewise.config import SEQUENCE_FEATURES, TRAIN_DAYS
from minutewise.operators import datasets as ds
from minutewise.operators import sequence_net as net
from minutewise.plans import ingest, ingest_sql, modeling
from minutewise.plans import modeling_sql as sql
from minutewise.sources import tables
from oracle import assert_same

CASES = {
    "scaler_stats": (modeling.scaler_stats, sql.SCALER_STATS_SQL),
    "class_weights": (modeling.class_weights, sql.CLASS_WEIGHTS_SQL),
    "sequence_windows": (modeling.sequence_windows, sql.SEQUENCE_WINDOWS_SQL),
    "prepare_model_inputs": (modeling.prepare_model_inputs, sql.PREPARE_MODEL_INPUTS_SQL),
    "missing_days_report": (modeling.missing_days_report, ingest_sql.MISSING_DAYS_REPORT_SQL),
    "split_by_day": (modeling.split_by_day, ingest_sql.SPLIT_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, text = CASES[name]
    assert_same(fn(spark, sf001), sf001, text, tol=1e-5)


def test_windows_hand_case(spark):
    rows = [("f", 0, m, float(v), int(v // 10)) for m, v in enumerate([10, 20, 30, 40, 50])]
    df = spark.createDataFrame(rows, "funcName string, day int, minute int, x double, target_5min int")
    out = ds.sequence_windows(df, ("funcName",), length=3, cols=("x",)).orderBy("minute").collect()
    assert [[v[0] for v in r["seq"]] for r in out] == [[10.0, 20.0, 30.0], [20.0, 30.0, 40.0]]
    assert [r["label"] for r in out] == [4, 5]


def test_scaling_hand_case(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = ds.stats_dict(ds.scaler_stats(train, (("s", ("a", "b")),)))["s"]
    assert stats["a"] == pytest.approx((2.0, 0.816497), abs=1e-6)
    assert stats["b"] == (5.0, 1.0)
    val = spark.createDataFrame([(4.0, 7.0)], "a double, b double")
    r = val.select(ds.scaled("a", stats["a"]).alias("a"), ds.scaled("b", stats["b"]).alias("b")).first()
    assert r["a"] == pytest.approx(2.449490, abs=1e-6) and r["b"] == pytest.approx(2.0)


def test_class_weights_hand_case(spark):
    train = spark.createDataFrame([(1,), (1,), (1,), (0,)], "target_5min int")
    got = {r["label"]: r["weight"] for r in ds.class_weights(train).collect()}
    assert got[1] == pytest.approx(2 / 3) and got[0] == pytest.approx(2.0)


def scalar_lstm(x, w):
    """One window at a time, gate by gate, for comparison with the batched scorer."""
    def sig(v):
        return 1 / (1 + np.exp(-v))

    def step(xt, h, c, d):
        z = w[f"{d}.w_input"] @ xt + w[f"{d}.b_input"] + w[f"{d}.w_hidden"] @ h + w[f"{d}.b_hidden"]
        i, f, g, o = z[0:64], z[64:128], z[128:192], z[192:256]
        c = sig(f) * c + sig(i) * np.tanh(g)
        return sig(o) * np.tanh(c), c

    h, c = np.zeros(64), np.zeros(64)
    for t in range(x.shape[0]):
        h, c = step(x[t], h, c, "fwd")
    hb, _ = step(x[-1], np.zeros(64), np.zeros(64), "bwd")
    v = np.concatenate([h, hb])
    v = (v - w["norm.running_mean"]) / np.sqrt(w["norm.running_var"] + 1e-5) * w["norm.gamma"] + w["norm.beta"]
    d1 = np.maximum(w["dense1.w"] @ v + w["dense1.b"], 0)
    return float(1 / (1 + np.exp(-(w["dense2.w"] @ d1 + w["dense2.b"])[0])))


def test_network_scores_match_scalar(spark, sf001):
    weights = net.weights_from_table(tables.lstm_weights(spark, sf001))
    scored = modeling.score_with_lstm_weights(spark, sf001)
    inputs = modeling.prepare_model_inputs(spark, sf001)
    got = {(r["day"], r["minute"]): r["prob"] for r in scored.collect()}
    rows = inputs.orderBy("day", "minute").collect()
    assert len(got) == len(rows)
    for r in rows[:: max(1, len(rows) // 300)]:
        want = scalar_lstm(np.array(r["seq"], dtype=np.float64), weights)
        assert got[(r["day"], r["minute"])] == pytest.approx(want, abs=1e-9)


def test_backward_half_sees_only_last_step(spark, sf001):
    w = net.weights_from_table(tables.lstm_weights(spark, sf001))
    w = dict(w)
    for k in ("fwd.w_input", "fwd.w_hidden", "fwd.b_input", "fwd.b_hidden"):
        w[k] = np.zeros_like(w[k])
    rng = np.random.default_rng(7)
    x = rng.normal(size=(4, 30, 7))
    y = x.copy()
    y[:, :29, :] = rng.normal(size=(4, 29, 7))
    assert np.allclose(net.forward(x, w), net.forward(y, w))


def test_windows_are_scored_in_small_blocks(spark, sf001):
    w = net.weights_from_table(tables.lstm_weights(spark, sf001))
    x = np.random.default_rng(3).normal(size=(10_000, 30, 7))
    x[1_500, 4, 2] = np.nan
    tracemalloc.start()
    probs = net.forward(x, w)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes
    # A window's score depends neither on its place nor on a missing value in another window.
    assert np.flatnonzero(np.isnan(probs)).tolist() == [1_500]
    some = [0, 999, 1_000, 1_499, 9_999]
    assert probs[some] == pytest.approx(np.ravel([net.forward(x[i:i + 1], w) for i in some]), rel=1e-12)


def test_sequences_by_function_keep_functions_apart(spark, sf001):
    scored = modeling.score_sequences_by_function(spark, sf001)
    windows = modeling.sequence_windows(spark, sf001)
    features = ingest.feature_table(spark, sf001, ("funcName",)).filter(F.col("day").isin(list(TRAIN_DAYS)))
    train = features.select(*SEQUENCE_FEATURES).toPandas()
    scale = train.std(ddof=0).replace(0, 1).to_numpy()
    rows = windows.orderBy("funcName", "day", "minute").toPandas()
    steps = (np.array([[list(step) for step in seq] for seq in rows.seq]) - train.mean().to_numpy()) / scale
    want = net.forward(steps, net.weights_from_table(tables.lstm_weights(spark, sf001)))
    got = scored.orderBy("funcName", "day", "minute").toPandas()
    assert len(got) == len(rows) and (got.label == rows.label).all()
    assert got.prob.to_numpy() == pytest.approx(np.ravel(want), abs=1e-4)
    assert scored.filter((F.col("prob") < 0) | (F.col("prob") > 1) | F.col("prob").isNull()).count() == 0
