"""How far features have moved from their distribution in the training days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import TABULAR_FEATURES, TEST_DAYS, TRAIN_DAYS, VAL_DAYS
from minutewise.functions.columns import ratio
from minutewise.session import fresh_path, write_table

WATCHED_FEATURES = (*TABULAR_FEATURES, "total_norm", "cold_rate")
#: Ranges of values that a feature's running counts are split into.
RANGES = 128


def feature_drift(features: DataFrame, names=WATCHED_FEATURES, train_days=TRAIN_DAYS, days=VAL_DAYS + TEST_DAYS,
                  ranges: int = RANGES) -> DataFrame:
    """Per watched day with rows and feature: both means and the largest distance between both distributions.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic against the training days, exact on values rounded
    to 6 decimals. Rows are first counted by value, for all days at once. The running counts that the distance
    needs are summed within ranges of values, with the counts below each range added from a small table, so no
    feature's values are sorted in one task. ``ranges`` changes task sizes only.
    """
    samples = {"train": F.col("day").isin(list(train_days)), **{f"day_{d}": F.col("day") == d for d in days}}
    values = F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), 6).alias("value"))
                                for n in names]))
    rows = features.where(F.col("day").isin([*train_days, *days])).select("day", values)
    counted = write_table(
        rows.groupBy("feature", "value").agg(*[F.count_if(chosen).alias(s) for s, chosen in samples.items()]),
        fresh_path(features.sparkSession, "feature-values"))
    # One row per feature, each with a bounded list.
    cuts = counted.groupBy("feature").agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges)]).alias("cuts"))
    placed = counted.join(F.broadcast(cuts), "feature").withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    carried = placed.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in samples]).select(
        "feature", "range", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in samples],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in samples])
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = placed.join(carried, ["feature", "range"]).select(
        "feature", "value", *samples, *[f"{s}_rows" for s in samples],
        *[ratio(F.col(f"{s}_below") + F.sum(s).over(up_to), f"{s}_rows").alias(f"{s}_share") for s in samples])
    per_feature = shares.groupBy("feature").agg(
        *[F.first(f"{s}_rows").alias(f"{s}_rows") for s in samples],
        *[F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum") for s in samples],
        *[F.max(F.abs(F.col(f"day_{d}_share") - F.col("train_share"))).alias(f"day_{d}_distance") for d in days])
    by_day = F.inline(F.array(*[F.struct(
        F.lit(d).cast("int").alias("day"), F.col(f"day_{d}_rows").alias("rows"),
        ratio(f"day_{d}_sum", f"day_{d}_rows").alias("day_mean"), F.col(f"day_{d}_distance").alias("distance")) for d in days]))
    out = per_feature.select("feature", ratio("train_sum", "train_rows").alias("train_mean"), by_day)
    return out.where("rows > 0").select("day", "feature", F.col("rows").cast("bigint").alias("rows"), "train_mean", "day_mean", "distance")
