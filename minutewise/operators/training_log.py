"""Early-stopping decisions read off training histories ``(run_id, epoch, val_auc, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import PATIENCE, SMOOTHING


def select_checkpoint(history: DataFrame, patience: int = PATIENCE, smooth: int = SMOOTHING,
                      run: str = "run_id") -> DataFrame:
    """Per run: distinct epochs, the kept (best) epoch and its smoothed AUC, and the stop epoch.

    smoothed(e) is the mean of the non-null val_auc of epochs e - smooth + 1 .. e. Walking the
    epochs with best = 0, an epoch improves when smoothed > best; best then becomes smoothed,
    so best before e is the running maximum of earlier smoothed values, floored at 0. Training
    stops at the first epoch that completes ``patience`` non-improving epochs in a row (else at
    the last epoch), and keeps the last improving epoch at or before it. Exact repeated log rows
    count once. A run is one group of at most a few hundred rows.
    """
    h = history.select(run, "epoch", "val_auc").dropDuplicates([run, "epoch"])
    w = Window.partitionBy(run).orderBy("epoch")
    smoothed = F.avg("val_auc").over(w.rangeBetween(1 - smooth, 0))
    h = h.withColumn("smoothed", smoothed)
    best_before = F.greatest(F.lit(0.0), F.coalesce(
        F.max("smoothed").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    h = h.withColumn("improves", F.coalesce(F.col("smoothed") > best_before, F.lit(False)))
    h = h.withColumn("rn", F.row_number().over(w))
    last_imp_rn = F.max(F.when(F.col("improves"), F.col("rn"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    h = h.withColumn("streak", F.col("rn") - F.coalesce(last_imp_rn, F.lit(0)))
    stop = F.coalesce(
        F.min(F.when(F.col("streak") >= patience, F.col("epoch"))).over(Window.partitionBy(run)),
        F.max("epoch").over(Window.partitionBy(run)),
    )
    h = h.withColumn("stop_epoch", stop)
    kept = F.when(F.col("improves") & (F.col("epoch") <= F.col("stop_epoch")), F.col("epoch"))
    out = h.groupBy(run).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max(kept).alias("best_epoch"),
        F.max_by("smoothed", kept).alias("best_auc"),
        F.first("stop_epoch").alias("stop_epoch"),
    )
    return out.select(run, F.col("epochs").cast("bigint"), F.col("best_epoch").cast("int"),
                      "best_auc", F.col("stop_epoch").cast("int"))
