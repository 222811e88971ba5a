"""Evaluation and policy jobs over deployed models' predictions.

The aligned table (labels of evaluated function minutes with both models' probabilities) feeds
several metrics, so it is written once below the shared folder and read back; each job below
then reads the narrow aligned table instead of recomputing the trace rollup and features.
Only two model weights ever reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.config import TEST_DAYS, VAL_DAYS
from minutewise.operators import metrics as mt
from minutewise.operators import policy as pol
from minutewise.operators import schedule, tuning
from minutewise.operators.alignment import align_predictions as align
from minutewise.operators.calibration import calibrate, squared_errors
from minutewise.operators.training_log import select_checkpoint as checkpoint_choice
from minutewise.plans.ingest import feature_table, minutes
from minutewise.session import fresh_path, write_table
from minutewise.sources import tables

log = logging.getLogger(__name__)

MODELS = {"seq": "prob_seq", "tab": "prob_tab"}
KEYS = ("funcName",)


def aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned labels and probabilities of the evaluated days, computed once and written."""
    df = align(feature_table(spark, tables_dir, KEYS, VAL_DAYS + TEST_DAYS), tables.predictions(spark, tables_dir), KEYS)
    return write_table(df, fresh_path(spark, "aligned"))


def align_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aligned(spark, tables_dir)


def _long(al: DataFrame, models=MODELS) -> DataFrame:
    return mt.long_scores(al, models, keep=("funcName", "day", "minute", "split", "actual"))


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each model on validation and test minutes, all functions pooled."""
    long = _long(aligned(spark, tables_dir))
    return mt.roc_auc(long, "actual", "prob", by=("split", "model"))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram AUC of each model and split (bounded aggregation state)."""
    long = _long(aligned(spark, tables_dir))
    return mt.approx_roc_auc(long, "actual", "prob", by=("split", "model"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = _long(aligned(spark, tables_dir))
    out = mt.classification_metrics(long, "actual", "prob", by=("split", "model"))
    return out.select("split", "model", *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
                      "precision", "recall", "f1")


def ensemble_weight_values(al: DataFrame) -> dict[str, dict]:
    """Validation AUC and blend weight of each model; weights NULL when an AUC is NULL."""
    val = _long(al.filter(F.col("split") == "val"))
    got = {r["model"]: r["auc"] for r in mt.roc_auc(val, "actual", "prob", by=("model",)).collect()}
    aucs = {m: got.get(m) for m in MODELS}
    if any(v is None for v in aucs.values()) or sum(aucs.values()) == 0:
        return {m: {"val_auc": aucs[m], "weight": None} for m in MODELS}
    total = sum(aucs.values())
    return {m: {"val_auc": aucs[m], "weight": aucs[m] / total} for m in MODELS}


def ensemble_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend weight of each model: its validation AUC over the sum of both."""
    w = ensemble_weight_values(aligned(spark, tables_dir))
    rows = [(m, v["val_auc"], v["weight"]) for m, v in w.items()]
    return spark.createDataFrame(rows, "model string, val_auc double, weight double")


def _blended(w_seq, w_tab):
    """w_seq * prob_seq + w_tab * prob_tab, NULL without weights."""
    if w_seq is None or w_tab is None:
        return F.lit(None).cast("double")
    return F.lit(float(w_seq)) * F.col("prob_seq") + F.lit(float(w_tab)) * F.col("prob_tab")


def blend(al: DataFrame, w_seq, w_tab) -> DataFrame:
    """Test rows with the weighted sum of both models' probabilities as prob_blend."""
    t = al.filter(F.col("split") == "test")
    return t.select("funcName", "day", "minute", "prob_seq", "prob_tab", _blended(w_seq, w_tab).alias("prob_blend"), "actual")


def blended(spark: SparkSession, tables_dir: str) -> DataFrame:
    al = aligned(spark, tables_dir)
    w = ensemble_weight_values(al)
    return blend(al, w["seq"]["weight"], w["tab"]["weight"])


def blend_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blended(spark, tables_dir)


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = blended(spark, tables_dir)
    long = mt.long_scores(b, {"seq": "prob_seq", "tab": "prob_tab", "blend": "prob_blend"}, keep=("actual",))
    return mt.roc_points(long, "actual", "prob", by=("model",))


def prediction_quality_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per function and model on test minutes: AUC within the function and F1 at 0.5."""
    al = aligned(spark, tables_dir).filter(F.col("split") == "test")
    long = _long(al)
    auc = mt.roc_auc(long, "actual", "prob", by=("funcName", "model"))
    f1 = mt.classification_metrics(long, "actual", "prob", by=("funcName", "model")).select("funcName", "model", "f1")
    return auc.join(f1, ["funcName", "model"], "inner").select("funcName", "model", "rows", "positives", "auc", "f1")


def multi_horizon_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of seq, tab and an even blend against the 1-, 5- and 15-minute labels on test rows."""
    al = aligned(spark, tables_dir).filter(F.col("split") == "test")
    al = al.withColumn("prob_even", 0.5 * F.col("prob_seq") + 0.5 * F.col("prob_tab"))
    return mt.multi_horizon_auc(al, {"seq": "prob_seq", "tab": "prob_tab", "blend": "prob_even"},
                                {1: "target_1min", 5: "actual", 15: "target_15min"}).drop("positives")


def blend_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model (seq, tab, blend): weight, validation and test AUC, precision, recall, F1."""
    al = aligned(spark, tables_dir)
    w = ensemble_weight_values(al)
    test = blend(al, w["seq"]["weight"], w["tab"]["weight"])
    long = mt.long_scores(test, {"seq": "prob_seq", "tab": "prob_tab", "blend": "prob_blend"}, keep=("actual",))
    auc = mt.roc_auc(long, "actual", "prob", by=("model",)).select("model", F.col("auc").alias("test_auc"))
    cls = mt.classification_metrics(long, "actual", "prob", by=("model",)).select("model", "precision", "recall", "f1")
    meta = spark.createDataFrame(
        [("seq", w["seq"]["weight"], w["seq"]["val_auc"]), ("tab", w["tab"]["weight"], w["tab"]["val_auc"]),
         ("blend", None, None)],
        "model string, weight double, val_auc double")
    return meta.join(auc, "model", "left").join(cls, "model", "left").select(
        "model", "weight", "val_auc", "test_auc", "precision", "recall", "f1")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blended(spark, tables_dir).select("funcName", "day", "minute", F.col("prob_blend").alias("prob"), "actual")


def adaptive_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.adaptive_threshold(_scored(spark, tables_dir), KEYS)


def static_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.static_policies(_scored(spark, tables_dir), KEYS)


def _trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = write_table(_scored(spark, tables_dir), fresh_path(spark, "scored"))
    return pol.policy_trace(scored, KEYS)


def rolling_miss_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.rolling_miss_rate(_trace(spark, tables_dir), KEYS)


def policy_backtest_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = pol.policy_summary(_trace(spark, tables_dir), KEYS)
    return out.select("funcName", "strategy", "rows", "cold_start_rate", "warmings", "reduction")


def policy_backtest(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """The three strategies pooled over all functions; the summary is also written as CSV."""
    out = pol.policy_summary(_trace(spark, tables_dir), ()).select("strategy", "cold_start_rate", "warmings", "reduction")
    out = write_table(out, fresh_path(spark, "policy_summary"))
    pol.write_summary_csv(out, summary_path or fresh_path(spark, "policy_summary_csv"))
    return out


def fixed_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.threshold_sweep(_scored(spark, tables_dir))


def select_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint_choice(tables.train_epochs(spark, tables_dir))


def warming_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When to keep each function warm, from the blended test forecasts, with the traffic met and the memory taken."""
    windows = write_table(schedule.warming_windows(_scored(spark, tables_dir)), fresh_path(spark, "warming_windows"))
    # The last window may reach into the day after.
    traffic = minutes(spark, tables_dir, KEYS, (*TEST_DAYS, max(TEST_DAYS) + 1))
    return schedule.warming_schedule(windows, traffic, tables.func_catalog(spark, tables_dir))


def tune_adaptive_controller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adaptive controller's settings tried on the validation days, and what the choice brings on the test days."""
    al = aligned(spark, tables_dir)
    weights = ensemble_weight_values(al)
    return tuning.tune_controller(al.select(*KEYS, "split", "day", "minute", "actual", _blended(
        weights["seq"]["weight"], weights["tab"]["weight"]).alias("prob")), KEYS)


def calibrate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blended test forecasts with the probability that the validation days give each.

    The mean squared error before and after is logged and written to a table of one row.
    """
    al = aligned(spark, tables_dir)
    weights = ensemble_weight_values(al)
    prob = F.round(_blended(weights["seq"]["weight"], weights["tab"]["weight"]), 9)
    out = calibrate(al.select(*KEYS, "day", "minute", "split", prob.alias("prob"), "actual"))
    out = write_table(out.select(*KEYS, "day", "minute", "prob", "calibrated", "actual"), fresh_path(spark, "calibrated"))
    path = fresh_path(spark, "calibration_errors")
    errors = write_table(squared_errors(out), path).first()
    log.warning("mean squared error of %d forecasts: %s before calibration, %s after (%s)", errors["rows"], errors["before"],
                errors["after"], path)
    return out
