"""Pairing deployed models' probabilities with the labels of the minutes they score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.config import SEQUENCE_LENGTH, TEST_DAYS, VAL_DAYS
from minutewise.operators.features import with_position


def latest_predictions(predictions: DataFrame, keys=("funcName",), models=("seq", "tab")) -> DataFrame:
    """One row per (*keys, day, minute) with each model's latest probability as prob_<model>.

    Rows without a probability are dropped; per model the latest ``issued_at`` wins, ties going
    to the larger prediction_id (exact repeats collapse). One partial/final aggregation, no sort.
    """
    keys = list(keys)
    p = predictions.filter(F.col("prob").isNotNull())
    order = F.struct("issued_at", "prediction_id")
    aggs = []
    for m in models:
        is_m = F.col("model") == m
        aggs.append(F.max_by(F.when(is_m, F.col("prob")), F.when(is_m, order)).alias(f"prob_{m}"))
    return p.groupBy(*keys, "day", "minute").agg(*aggs)


def evaluation_rows(features: DataFrame, keys=("funcName",), days=VAL_DAYS + TEST_DAYS,
                    warmup: int = SEQUENCE_LENGTH) -> DataFrame:
    """Feature rows of the evaluated days minus each series-day's first ``warmup`` rows.

    The day filter sits on a window partition column, so it is pushed below the windows.
    """
    keys = list(keys)
    f = features.filter(F.col("day").isin(list(days)))
    return with_position(f, keys, "_eval_pos").filter(F.col("_eval_pos") >= warmup).drop("_eval_pos")


def align_predictions(features: DataFrame, predictions: DataFrame, keys=("funcName",),
                      val_days=VAL_DAYS, test_days=TEST_DAYS, warmup: int = SEQUENCE_LENGTH) -> DataFrame:
    """Evaluated minutes with both deployed models' probabilities and their labels.

    Columns: *keys, day, minute, split, prob_seq, prob_tab, actual (target_5min), target_1min,
    target_15min. Minutes missing either model's probability are dropped.
    """
    keys = list(keys)
    labels = evaluation_rows(features, keys, tuple(val_days) + tuple(test_days), warmup)
    probs = latest_predictions(predictions, keys)
    joined = labels.join(probs, [*keys, "day", "minute"], "inner").filter(
        F.col("prob_seq").isNotNull() & F.col("prob_tab").isNotNull())
    split = F.when(F.col("day").isin(list(val_days)), "val").when(F.col("day").isin(list(test_days)), "test")
    return joined.select(
        *keys, "day", "minute", split.alias("split"), "prob_seq", "prob_tab",
        F.col("target_5min").alias("actual"), "target_1min", "target_15min",
    )
