"""Forecast scores turned into probabilities that hold on average."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(scored: DataFrame, fit_on: str = "val", apply_to: str = "test", score: str = "prob", label: str = "actual",
              name: str = "calibrated") -> DataFrame:
    """The rows of split ``apply_to`` with ``name``: the share of positive labels to expect at their score.

    That share is the non-decreasing function of the score that is closest to the labels of split ``fit_on``, linear
    between neighbouring scores and level beyond the ends. It is NULL without a score or without rows to fit on.

    Rows are first folded to one per distinct score. What the fit brings to the driver are the steps of the
    function; as labels are 0 or 1, their number grows far more slowly than the rows.
    """
    steps = scored.where((F.col("split") == fit_on) & F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(score).agg(
        F.avg(label).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    rows = scored.where(F.col("split") == apply_to)
    if steps.isEmpty():
        return rows.withColumn(name, F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol=score, labelCol="share", weightCol="rows", predictionCol="_share").fit(steps)
    known = F.col(score).isNotNull()
    filled = rows.withColumns({"_score": F.col(score), score: F.coalesce(score, F.lit(0.0)), "_known": known})
    return model.transform(filled).select(
        *[F.col("_score").alias(score) if c == score else F.col(c) for c in rows.columns],
        F.when(F.col("_known"), F.col("_share")).alias(name))


def squared_errors(calibrated: DataFrame, score: str = "prob", label: str = "actual", name: str = "calibrated") -> DataFrame:
    """One row: the number of rows, and the mean squared difference from the label before and after calibration."""
    return calibrated.agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col(score) - F.col(label)) ** 2).alias("before"),
                          F.avg((F.col(name) - F.col(label)) ** 2).alias("after"))
