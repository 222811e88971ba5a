"""Warming-policy backtests over scored minutes ``(*keys, day, minute, prob, actual)``.

A minute is a cold start when its label is 1 and it was not warmed; warming always works and
costs nothing. The adaptive controller is a true recurrence (each decision changes the history
that moves the threshold), so it runs per series in ``applyInPandas``; a group holds one row per
scored minute of one series, so its size is bounded by the minutes in the period, not by the
request volume, and a series-year is 525,600 narrow rows.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.config import ADAPTIVE, CONTROLLER, DECISION_THRESHOLD, FIXED_THRESHOLD, NO_WARMING
from minutewise.functions.columns import ratio
from minutewise.functions.shipping import ship_package


@dataclass
class ControllerState:
    """Threshold and the last ``window`` (warmed, actual) pairs of one series."""

    threshold: float = CONTROLLER["base_threshold"]
    history: deque = field(default_factory=deque)


def run_controller(probs, actuals, state: ControllerState | None = None, base_threshold=0.5, window=30,
                   step=0.03, fp_limit=0.25, fn_limit=0.25, min_history=10, lower=0.15, upper=0.85):
    """Replay the adaptive threshold over rows already in time order.

    For each row: warm when prob >= threshold; append (warmed, actual) keeping the last
    ``window`` pairs; with at least ``min_history`` pairs, raise the threshold by ``step`` (up to
    ``upper``) when the false-positive rate FP / max(1, negatives) exceeds ``fp_limit``,
    otherwise lower it (down to ``lower``) when the false-negative rate FN / max(1, positives)
    exceeds ``fn_limit``. Returns (thresholds after each update, warmed flags, final state).

    The label of a row is fed back right after its decision, although a five-minute label is
    only known five minutes later; backtests with it are therefore slightly optimistic.
    """
    if state is None:
        state = ControllerState(threshold=base_threshold)
    hist = state.history
    fp = sum(1 for w, a in hist if w == 1 and a == 0)
    fn = sum(1 for w, a in hist if w == 0 and a == 1)
    pos = sum(1 for _, a in hist if a == 1)
    t = state.threshold
    n = len(probs)
    out_t = np.empty(n, dtype=np.float64)
    out_w = np.empty(n, dtype=np.int32)
    for i in range(n):
        p = probs[i]
        a = int(actuals[i])
        w = 1 if (p is not None and not np.isnan(p) and p >= t) else 0
        hist.append((w, a))
        fp += w == 1 and a == 0
        fn += w == 0 and a == 1
        pos += a == 1
        if len(hist) > window:
            ow, oa = hist.popleft()
            fp -= ow == 1 and oa == 0
            fn -= ow == 0 and oa == 1
            pos -= oa == 1
        if len(hist) >= min_history:
            neg = len(hist) - pos
            if fp / max(1, neg) > fp_limit:
                t = min(upper, t + step)
            elif fn / max(1, pos) > fn_limit:
                t = max(lower, t - step)
        out_t[i] = t
        out_w[i] = w
    state.threshold = t
    return out_t, out_w, state


def adaptive_schema(keys) -> T.StructType:
    fields = [T.StructField(k, T.StringType()) for k in keys]
    return T.StructType(fields + [
        T.StructField("day", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("warmed", T.IntegerType()),
        T.StructField("cold_start", T.IntegerType()),
    ])


def adaptive_threshold(scored: DataFrame, keys=("funcName",), prob: str = "prob", actual: str = "actual",
                       **controller) -> DataFrame:
    """Per-series adaptive warming decisions in (day, minute) order, state carried across days.

    Columns: *keys, day, minute, prob, threshold (after the row's update), warmed, cold_start.
    Series never affect each other. With ``keys=()`` the whole table is one series.
    """
    ship_package()
    params = {**CONTROLLER, **controller}
    keys = list(keys)
    group_cols = keys or ["_series"]
    df = scored.select(*keys, "day", "minute", F.col(prob).cast("double").alias("prob"),
                       F.col(actual).cast("int").alias("actual"))
    if not keys:
        df = df.withColumn("_series", F.lit(""))
    out_keys = keys

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "minute"], kind="mergesort")
        t, w, _ = run_controller(pdf["prob"].to_numpy(), pdf["actual"].to_numpy(), **params)
        res = pd.DataFrame({k: pdf[k].to_numpy() for k in out_keys})
        res["day"] = pdf["day"].to_numpy().astype("int32")
        res["minute"] = pdf["minute"].to_numpy().astype("int32")
        res["prob"] = pdf["prob"].to_numpy()
        res["threshold"] = t
        res["warmed"] = w
        res["cold_start"] = ((pdf["actual"].to_numpy() == 1) & (w == 0)).astype("int32")
        return res

    return df.groupBy(*group_cols).applyInPandas(replay, schema=adaptive_schema(out_keys))


def static_policies(scored: DataFrame, keys=("funcName",), prob: str = "prob", actual: str = "actual",
                    threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Two rows per scored minute: never warm, and warm when prob >= threshold."""
    keys = list(keys)
    fixed = F.when(F.col(prob) >= threshold, 1).otherwise(0)
    rows = F.array(
        F.struct(F.lit(NO_WARMING).alias("strategy"), F.lit(0).alias("warmed")),
        F.struct(F.lit(FIXED_THRESHOLD).alias("strategy"), fixed.alias("warmed")),
    )
    out = scored.select(*keys, "day", "minute", F.col(actual).alias("_actual"), F.inline(rows))
    cold = F.when((F.col("_actual") == 1) & (F.col("warmed") == 0), 1).otherwise(0)
    return out.select(*keys, "day", "minute", "strategy", F.col("warmed").cast("int").alias("warmed"),
                      cold.cast("int").alias("cold_start"))


def policy_trace(scored: DataFrame, keys=("funcName",), prob: str = "prob", actual: str = "actual",
                 **controller) -> DataFrame:
    """Static and adaptive decisions as one long table with a ``strategy`` column."""
    keys = list(keys)
    static = static_policies(scored, keys, prob, actual)
    adaptive = adaptive_threshold(scored, keys, prob, actual, **controller).select(
        *keys, "day", "minute", F.lit(ADAPTIVE).alias("strategy"), "warmed", "cold_start")
    return static.unionByName(adaptive)


def policy_summary(trace: DataFrame, keys=()) -> DataFrame:
    """Per (*keys, strategy): minutes, cold-start rate, warmings, reduction against no warming.

    The baseline rate comes from a window over each series' three summary rows.
    """
    keys = list(keys)
    per = trace.groupBy(*keys, "strategy").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("cold_start").alias("cold_start_rate"),
        F.coalesce(F.sum("warmed"), F.lit(0)).cast("bigint").alias("warmings"),
    )
    base = F.max(F.when(F.col("strategy") == NO_WARMING, F.col("cold_start_rate"))).over(Window.partitionBy(*keys))
    reduction = F.lit(1.0) - ratio("cold_start_rate", base)
    return per.withColumn("reduction", F.when(base != 0, reduction))


def rolling_miss_rate(trace: DataFrame, keys=("funcName",), width: int = 15) -> DataFrame:
    """Trailing mean of cold_start over ``width`` rows per (series, strategy), crossing days.

    NULL until a full frame of ``width`` rows exists.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "strategy").orderBy("day", "minute").rowsBetween(1 - width, 0)
    rate = F.when(F.count(F.lit(1)).over(w) == width, F.avg("cold_start").over(w))
    return trace.select(*keys, "strategy", "day", "minute", rate.alias("miss_rate"))


def threshold_sweep(scored: DataFrame, prob: str = "prob", actual: str = "actual", steps: int = 20) -> DataFrame:
    """Cold starts against warmings for fixed thresholds k / steps, k = 1 .. steps - 1.

    Each row is placed once at the largest k whose threshold it reaches; a cumulative sum over
    the steps + 1 histogram cells then gives every threshold at once, with no join of rows
    against thresholds.
    """
    p = F.col(prob)
    k0 = F.floor(p * steps).cast("int")
    k1 = F.when(p < k0 / F.lit(float(steps)), k0 - 1).otherwise(k0)
    k = F.when(p >= (k1 + 1) / F.lit(float(steps)), k1 + 1).otherwise(k1)
    cell = F.when(p.isNull(), F.lit(0)).otherwise(F.least(F.greatest(k, F.lit(0)), F.lit(steps - 1)))
    hist = scored.groupBy(cell.alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(actual) == 1).alias("pos"),
    )
    spark = scored.sparkSession
    grid = spark.range(0, steps).select(F.col("id").cast("int").alias("k"))
    full = grid.join(hist, "k", "left").fillna(0, subset=["n", "pos"])
    down = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = full.select(
        "k",
        F.sum("n").over(down).alias("warmings"),
        F.sum("pos").over(down).alias("warmed_pos"),
        F.sum("n").over(everything).alias("N"),
        F.sum("pos").over(everything).alias("P"),
    ).filter(F.col("k") >= 1)
    rate = ratio(F.col("P") - F.col("warmed_pos"), "N")
    base = ratio("P", "N")
    return full.select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        rate.alias("cold_start_rate"),
        F.col("warmings").cast("bigint").alias("warmings"),
        (F.col("warmings") - F.col("warmed_pos")).cast("bigint").alias("wasted_warmings"),
        F.when(base != 0, F.lit(1.0) - rate / base).alias("reduction"),
    )


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Write the pooled policy summary as one headed CSV file."""
    out = summary.select(
        F.col("strategy").alias("Strategy"),
        F.col("cold_start_rate").alias("Cold Start Rate"),
        F.col("warmings").alias("Warmings"),
        F.col("reduction").alias("Reduction vs Baseline"),
    )
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
