"""The adaptive warming controller run on predictions as they arrive.

Predictions arrive out of order and a minute may receive several (a late re-issue wins). A
prediction issued more than ``lateness_minutes`` after the end of its minute is dropped. Each
micro-batch merges its predictions into the pending minutes kept from the previous batch
(latest issue per model wins), closes the minutes whose lateness limit has passed the latest
issue time seen, blends and labels them, and runs each function's controller over its closed
minutes in (day, minute) order, starting from the controller state the previous batch left.
Minutes close in deadline order, so every function sees its minutes in time order, never in
arrival order. Decisions, pending minutes, controller states and progress are written per
batch id, so a replayed batch overwrites its own output and a restart continues with the same
thresholds. ``flush`` closes everything still pending when the stream has ended.

The controller step is the same function as the batch backtest's (``policy.run_controller``).
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.config import CONTROLLER
from minutewise.functions.columns import minute_start_timestamp
from minutewise.functions.shipping import ship_package
from minutewise.operators.policy import ControllerState, run_controller
from minutewise.streaming import state as st

LATENESS_MINUTES = 15

PENDING_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("prediction_id", T.LongType()),
    T.StructField("deadline", T.TimestampType()),
])
CONTROL_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("hist_w", T.ArrayType(T.IntegerType())),
    T.StructField("hist_a", T.ArrayType(T.IntegerType())),
])
DECISION_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("prob", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("warmed", T.IntegerType()),
    T.StructField("cold_start", T.IntegerType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_issued", T.TimestampType())])
STEP_SCHEMA = T.StructType([*DECISION_SCHEMA.fields, T.StructField("kind", T.StringType()),
                            T.StructField("hist_w", T.ArrayType(T.IntegerType())),
                            T.StructField("hist_a", T.ArrayType(T.IntegerType()))])


def on_time(predictions: DataFrame, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Predictions with a probability, issued no later than ``lateness_minutes`` after their minute."""
    deadline = F.timestamp_add("MINUTE", F.lit(1 + lateness_minutes), minute_start_timestamp("day", "minute"))
    p = predictions.filter(F.col("prob").isNotNull()).select(
        "funcName", F.col("day").cast("int").alias("day"), F.col("minute").cast("int").alias("minute"), "model",
        F.col("prob").cast("double").alias("prob"), F.col("issued_at").cast("timestamp").alias("issued_at"),
        F.col("prediction_id").cast("bigint").alias("prediction_id"), deadline.alias("deadline"))
    return p.filter(F.col("issued_at") <= F.col("deadline"))


def controller_step(rows: DataFrame, control: DataFrame, params: dict) -> DataFrame:
    """Decisions for closed, blended minutes and each touched function's new controller state."""
    ship_package()
    joined = rows.join(control.withColumnRenamed("threshold", "state_threshold"), "funcName", "left")

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "minute"], kind="mergesort")
        first = pdf.iloc[0]
        if pd.isna(first["state_threshold"]):
            state = ControllerState(threshold=params["base_threshold"])
        else:
            state = ControllerState(threshold=float(first["state_threshold"]),
                                    history=deque(zip([int(v) for v in first["hist_w"]],
                                                      [int(v) for v in first["hist_a"]])))
        t, w, state = run_controller(pdf["prob"].to_numpy(), pdf["actual"].to_numpy(), state, **params)
        actual = pdf["actual"].to_numpy()
        dec = pd.DataFrame({
            "funcName": pdf["funcName"].to_numpy(), "day": pdf["day"].to_numpy().astype("int32"),
            "minute": pdf["minute"].to_numpy().astype("int32"), "prob": pdf["prob"].to_numpy(),
            "threshold": t, "warmed": w, "cold_start": ((actual == 1) & (w == 0)).astype("int32"),
            "kind": "decision", "hist_w": None, "hist_a": None,
        })
        hw = [int(x) for x, _ in state.history]
        ha = [int(a) for _, a in state.history]
        last = pd.DataFrame({"funcName": [first["funcName"]], "day": [None], "minute": [None], "prob": [None],
                             "threshold": [state.threshold], "warmed": [None], "cold_start": [None],
                             "kind": ["state"], "hist_w": [hw], "hist_a": [ha]})
        return pd.concat([dec, last], ignore_index=True)

    return joined.groupBy("funcName").applyInPandas(step, schema=STEP_SCHEMA)


def close_minutes(spark: SparkSession, pending: DataFrame, horizon, labels: DataFrame, w_seq: float, w_tab: float,
                  out_path: str, batch_id: int, params: dict) -> DataFrame:
    """Decide the pending minutes whose deadline passed ``horizon`` (all when it is None)."""
    closing = pending if horizon is None else pending.filter(F.col("deadline") < F.lit(horizon))
    probs = closing.groupBy("funcName", "day", "minute").agg(
        F.max(F.when(F.col("model") == "seq", F.col("prob"))).alias("prob_seq"),
        F.max(F.when(F.col("model") == "tab", F.col("prob"))).alias("prob_tab"),
    ).filter(F.col("prob_seq").isNotNull() & F.col("prob_tab").isNotNull())
    rows = probs.join(labels, ["funcName", "day", "minute"], "inner").select(
        "funcName", "day", "minute",
        (F.lit(w_seq) * F.col("prob_seq") + F.lit(w_tab) * F.col("prob_tab")).alias("prob"), "actual")
    control_root = f"{out_path}/_control"
    prev_control = st.read_version(spark, control_root, batch_id - 1, CONTROL_SCHEMA)
    stepped = controller_step(rows, prev_control, params).persist()
    stepped.filter(F.col("kind") == "decision").select(*DECISION_SCHEMA.fieldNames()).write.mode(
        "overwrite").parquet(f"{out_path}/decisions/batch_id={batch_id}")
    touched = stepped.filter(F.col("kind") == "state").select("funcName", "threshold", "hist_w", "hist_a")
    control = prev_control.join(touched.select("funcName"), "funcName", "left_anti").unionByName(touched)
    st.write_version(control, control_root, batch_id)
    stepped.unpersist()
    return closing


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_path: str, labels: DataFrame,
                w_seq: float, w_tab: float, lateness_minutes: int = LATENESS_MINUTES, params: dict | None = None) -> None:
    """Process one micro-batch of predictions (the ``foreachBatch`` body)."""
    params = {**CONTROLLER, **(params or {})}
    pending_root = f"{out_path}/_pending"
    progress_root = f"{out_path}/_progress"
    prev = st.read_version(spark, pending_root, batch_id - 1, PENDING_SCHEMA)
    fresh = on_time(batch, lateness_minutes)
    order = F.struct("issued_at", "prediction_id")
    merged = prev.unionByName(fresh).groupBy("funcName", "day", "minute", "model").agg(
        F.max_by(F.struct(*[c for c in PENDING_SCHEMA.fieldNames() if c not in ("funcName", "day", "minute", "model")]),
                 order).alias("r")).select("funcName", "day", "minute", "model", "r.*").persist()
    prev_progress = st.read_version(spark, progress_root, batch_id - 1, PROGRESS_SCHEMA)
    horizon = prev_progress.unionByName(batch.select(F.col("issued_at").cast("timestamp").alias("max_issued"))).agg(
        F.max("max_issued")).first()[0]
    if horizon is not None:
        close_minutes(spark, merged, horizon, labels, w_seq, w_tab, out_path, batch_id, params)
        still = merged.filter(F.col("deadline") >= F.lit(horizon))
    else:
        st.write_version(st.read_version(spark, f"{out_path}/_control", batch_id - 1, CONTROL_SCHEMA),
                         f"{out_path}/_control", batch_id)
        still = merged
    st.write_version(still, pending_root, batch_id)
    merged.unpersist()
    st.write_version(spark.createDataFrame([(horizon,)], PROGRESS_SCHEMA), progress_root, batch_id)


def start_threshold_stream(predictions: DataFrame, out_path: str, checkpoint: str, labels: DataFrame,
                           w_seq: float, w_tab: float, lateness_minutes: int = LATENESS_MINUTES,
                           params: dict | None = None, available_now: bool = True):
    """Start the stream over arriving predictions; decisions land in ``out_path/decisions``."""
    spark = predictions.sparkSession

    def body(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, out_path, labels, w_seq, w_tab, lateness_minutes, params)

    writer = predictions.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush(spark: SparkSession, out_path: str, labels: DataFrame, w_seq: float, w_tab: float,
          params: dict | None = None) -> None:
    """After the stream has ended, decide every minute still pending."""
    params = {**CONTROLLER, **(params or {})}
    last = st.latest_version(spark, f"{out_path}/_progress")
    pending = st.read_version(spark, f"{out_path}/_pending", last, PENDING_SCHEMA)
    close_minutes(spark, pending, None, labels, w_seq, w_tab, out_path, last + 1, params)
    st.write_version(spark.createDataFrame([], PENDING_SCHEMA), f"{out_path}/_pending", last + 1)
    st.write_version(spark.createDataFrame([(None,)], PROGRESS_SCHEMA), f"{out_path}/_progress", last + 1)


def decisions(spark: SparkSession, out_path: str) -> DataFrame:
    """All decisions emitted so far."""
    schema = T.StructType([*DECISION_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{out_path}/decisions").select(*DECISION_SCHEMA.fieldNames())
