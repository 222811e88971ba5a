"""Evaluation jobs against reference SQL; the adaptive controller against a plain replay."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from minutewise.config import ADAPTIVE, FIXED_THRESHOLD, NO_WARMING
from minutewise.plans import evaluation as q
from minutewise.plans import evaluation_sql as sql
from oracle import assert_same

CASES = {
    "align_predictions": (q.align_predictions, sql.ALIGN_PREDICTIONS_SQL),
    "roc_auc_by_model": (q.roc_auc_by_model, sql.ROC_AUC_BY_MODEL_SQL),
    "classification_metrics": (q.classification_metrics, sql.CLASSIFICATION_METRICS_SQL),
    "ensemble_weights": (q.ensemble_weights, sql.ENSEMBLE_WEIGHTS_SQL),
    "blend_scores": (q.blend_scores, sql.BLEND_SCORES_SQL),
    "roc_curve_points": (q.roc_curve_points, sql.ROC_CURVE_POINTS_SQL),
    "prediction_quality_by_function": (q.prediction_quality_by_function, sql.PREDICTION_QUALITY_BY_FUNCTION_SQL),
    "multi_horizon_auc": (q.multi_horizon_auc, sql.MULTI_HORIZON_AUC_SQL),
    "blend_and_evaluate": (q.blend_and_evaluate, sql.BLEND_AND_EVALUATE_SQL),
    "static_policies": (q.static_policies, sql.STATIC_POLICIES_SQL),
    "fixed_threshold_sweep": (q.fixed_threshold_sweep, sql.FIXED_THRESHOLD_SWEEP_SQL),
    "warming_schedule": (q.warming_schedule, sql.WARMING_SCHEDULE_SQL),
    "select_checkpoint": (q.select_checkpoint, sql.SELECT_CHECKPOINT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, text = CASES[name]
    assert_same(fn(spark, sf001), sf001, text)


def test_select_checkpoint_on_odd_rows(spark, odd_dir):
    assert_same(q.select_checkpoint(spark, odd_dir), odd_dir, sql.SELECT_CHECKPOINT_SQL)


def test_approx_auc_within_tolerance(spark, sf001):
    exact = {(r["split"], r["model"]): r for r in q.roc_auc_by_model(spark, sf001).collect()}
    approx = {(r["split"], r["model"]): r for r in q.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["rows"], a["positives"]) == (e["rows"], e["positives"])
        assert (a["auc"] is None) == (e["auc"] is None)
        if e["auc"] is not None:
            assert abs(a["auc"] - e["auc"]) <= 0.001


def replay(rows):
    """Row-by-row controller, written plainly from its rules, for comparison."""
    t, hist, out = 0.5, [], []
    for prob, actual in rows:
        warmed = int(prob >= t)
        hist.append((warmed, actual))
        hist = hist[-30:]
        if len(hist) >= 10:
            neg = max(1, sum(1 for _, a in hist if a == 0))
            pos = max(1, sum(1 for _, a in hist if a == 1))
            fp = sum(1 for w, a in hist if w == 1 and a == 0) / neg
            fn = sum(1 for w, a in hist if w == 0 and a == 1) / pos
            if fp > 0.25:
                t = min(0.85, t + 0.03)
            elif fn > 0.25:
                t = max(0.15, t - 0.03)
        out.append((t, warmed))
    return out


def test_adaptive_matches_replay(spark, sf001):
    got = q.adaptive_threshold(spark, sf001).toPandas()
    scored = q.blend_scores(spark, sf001).toPandas()
    assert len(got) == len(scored)
    for fn, g in got.groupby("funcName"):
        g = g.sort_values(["day", "minute"])
        s = scored[scored.funcName == fn].sort_values(["day", "minute"])
        want = replay(list(zip(s.prob_blend, s.actual)))
        assert [w for _, w in want] == list(g.warmed)
        assert all(abs(a - b) < 1e-9 for (a, _), b in zip(want, g.threshold))
        cold = [int(a == 1 and w == 0) for (_, w), a in zip(want, s.actual)]
        assert cold == list(g.cold_start)


def test_policy_backtest_is_consistent(spark, sf001):
    summary = {r["strategy"]: r for r in q.policy_backtest(spark, sf001).collect()}
    scored = q.blend_scores(spark, sf001).toPandas()
    base = (scored.actual == 1).mean()
    assert summary[NO_WARMING]["cold_start_rate"] == pytest.approx(base)
    assert summary[NO_WARMING]["warmings"] == 0 and summary[NO_WARMING]["reduction"] == pytest.approx(0.0)
    fixed = ((scored.actual == 1) & (scored.prob_blend < 0.5)).mean()
    assert summary[FIXED_THRESHOLD]["cold_start_rate"] == pytest.approx(fixed)
    adaptive = q.adaptive_threshold(spark, sf001).toPandas()
    assert summary[ADAPTIVE]["cold_start_rate"] == pytest.approx(adaptive.cold_start.mean())
    assert summary[ADAPTIVE]["warmings"] == adaptive.warmed.sum()


def test_rolling_miss_rate_matches_pandas(spark, sf001):
    got = q.rolling_miss_rate(spark, sf001).toPandas()
    adaptive = q.adaptive_threshold(spark, sf001).toPandas().assign(strategy=ADAPTIVE)
    decided = pd.concat([q.static_policies(spark, sf001).toPandas(), adaptive])
    for (fn, strat), g in got.groupby(["funcName", "strategy"]):
        g = g.sort_values(["day", "minute"])
        assert g.miss_rate.iloc[:14].isna().all()
        cold = decided[(decided.funcName == fn) & (decided.strategy == strat)].sort_values(["day", "minute"]).cold_start
        assert g.miss_rate.to_numpy() == pytest.approx(cold.rolling(15).mean().to_numpy(), nan_ok=True)
    by_fn = q.policy_backtest_by_function(spark, sf001).toPandas()
    assert set(by_fn.strategy) == {NO_WARMING, FIXED_THRESHOLD, ADAPTIVE}
    assert len(got) == by_fn.rows.sum()
