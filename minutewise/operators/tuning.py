"""Choosing the adaptive controller's settings by replaying all of them at once."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import CONTROLLER
from minutewise.functions.columns import ratio
from minutewise.functions.shipping import ship_package

HISTORIES = (15, 30, 60)
STEPS = (0.01, 0.03, 0.05)
FP_LIMITS = (0.15, 0.25, 0.35)
FN_LIMITS = (0.15, 0.25, 0.35)
GRID = tuple(product(HISTORIES, STEPS, FP_LIMITS, FN_LIMITS))

COUNTS = ("tp", "fp", "fn", "tn")


def replay_settings(probs: np.ndarray, actuals: np.ndarray, grid=GRID, base_threshold: float = CONTROLLER["base_threshold"],
                    min_history: int = CONTROLLER["min_history"], lower: float = CONTROLLER["lower"],
                    upper: float = CONTROLLER["upper"]) -> np.ndarray:
    """Whether each row (in time order) is warmed under each setting of ``grid``: one column per setting.

    The rule is that of ``policy.run_controller``; here each step of it moves all settings' thresholds together.
    """
    history, step, fp_limit, fn_limit = (np.array(values) for values in zip(*grid, strict=True))
    rows = len(probs)
    probs = np.nan_to_num(np.asarray(probs, dtype=np.float64), nan=-np.inf)
    positive = np.asarray(actuals) == 1
    warmed = np.zeros((rows, len(grid)), dtype=bool)
    threshold = np.full(len(grid), base_threshold)
    false_alarms, misses, positives, held = (np.zeros(len(grid), dtype=np.int64) for _ in range(4))
    every = np.arange(len(grid))
    for i in range(rows):
        warmed[i] = probs[i] >= threshold
        left = i - history
        leaves = left >= 0
        if positive[i]:
            misses += ~warmed[i]
            positives += 1
        else:
            false_alarms += warmed[i]
        if leaves.any():
            left = np.maximum(left, 0)
            was_warmed, was_positive = warmed[left, every], positive[left]
            false_alarms -= leaves & was_warmed & ~was_positive
            misses -= leaves & was_positive & ~was_warmed
            positives -= leaves & was_positive
        held = np.minimum(i + 1, history)
        ready = held >= min_history
        raises = ready & (false_alarms / np.maximum(1, held - positives) > fp_limit)
        lowers = ready & ~raises & (misses / np.maximum(1, positives) > fn_limit)
        threshold = np.where(raises, np.minimum(upper, threshold + step), np.where(lowers, np.maximum(lower, threshold - step), threshold))
    return warmed


def replay_counts(scored: DataFrame, keys=("funcName",), grid=GRID) -> DataFrame:
    """(*keys, split, setting, tp, fp, fn, tn) of ``scored`` (*keys, split, day, minute, prob, actual).

    Each series starts afresh on each split. One shuffle serves all settings; a group has one row per minute of
    one series. ``setting`` is the place in ``grid``.
    """
    ship_package()
    keys = list(keys)

    def replay(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["day", "minute"], kind="mergesort")
        warmed = replay_settings(group["prob"].to_numpy(), group["actual"].to_numpy(), grid)
        positive = (group["actual"].to_numpy() == 1)[:, None]
        out = pd.DataFrame({k: [group[k].iloc[0]] * len(grid) for k in [*keys, "split"]})
        out["setting"] = np.arange(len(grid), dtype=np.int32)
        for name, chosen in zip(COUNTS, (warmed & positive, warmed & ~positive, ~warmed & positive, ~warmed & ~positive), strict=True):
            out[name] = chosen.sum(axis=0)
        return out

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in scored.schema if field.name in [*keys, "split"])
    rows = scored.select(*keys, "split", "day", "minute", F.col("prob").cast("double"), F.col("actual").cast("int"))
    return rows.groupBy(*keys, "split").applyInPandas(
        replay, f"{kinds}, setting int, tp bigint, fp bigint, fn bigint, tn bigint").select(*keys, "split", "setting", *COUNTS)


def tune_controller(scored: DataFrame, keys=("funcName",), grid=GRID) -> DataFrame:
    """One row per setting: F1 on validation and test rows, and what is left and spent on the test rows.

    ``chosen`` marks the one with the highest validation F1, rounded to 9 decimals; of equal ones the first by history,
    step, limit of false positives and limit of false negatives.
    """
    spark = scored.sparkSession
    sums = replay_counts(scored, keys, grid).groupBy("setting").agg(*[
        F.coalesce(F.sum(F.when(F.col("split") == split, F.col(c))), F.lit(0)).alias(f"{split}_{c}")
        for split in ("val", "test") for c in COUNTS])
    settings = spark.createDataFrame([(i, int(h), *map(float, rest)) for i, (h, *rest) in enumerate(grid)],
                                     "setting int, history int, step double, fp_limit double, fn_limit double")
    names = ("history", "step", "fp_limit", "fn_limit")
    table = settings.join(sums, "setting", "left").fillna(0)

    def f1(split: str):
        tp, fp, fn = (F.col(f"{split}_{c}") for c in ("tp", "fp", "fn"))
        return F.coalesce(ratio(2 * tp, 2 * tp + fp + fn), F.lit(0.0))

    test_rows = F.col("test_tp") + F.col("test_fp") + F.col("test_fn") + F.col("test_tn")
    out = table.select(*names, f1("val").alias("val_f1"), f1("test").alias("test_f1"),
                       ratio("test_fn", test_rows).alias("test_cold_start_rate"),
                       (F.col("test_tp") + F.col("test_fp")).cast("bigint").alias("test_warmings"))
    # One row per setting, whatever the size of the data.
    best_first = Window.orderBy(F.desc(F.round("val_f1", 9)), *names)
    return out.withColumn("chosen", F.row_number().over(best_first) == 1)
