"""Model inputs from the feature table: day splits, scaling statistics, class weights, windows.

Scaling statistics are one aggregation over the training rows (a single row of means and
population deviations); they are small model parameters, applied as column arithmetic.
Sequence windows are built by a window function over each series-day after the last shuffle,
so the 30-fold copy of the data is produced partition-locally and never shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutewise.config import PRIMARY_LABEL, SEQUENCE_FEATURES, SEQUENCE_LENGTH, SPLITS, TABULAR_FEATURES
from minutewise.operators.features import day_window

log = logging.getLogger(__name__)

FEATURE_SETS = (("tabular", TABULAR_FEATURES), ("sequence", SEQUENCE_FEATURES))


class EmptySplit(ValueError):
    """Raised when a configured split has no feature rows."""


def split_column(splits=SPLITS):
    """The split name of a row's day; NULL for days outside every split."""
    expr = None
    for name, days in splits:
        cond = F.col("day").isin(list(days))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def assign_split(features: DataFrame, splits=SPLITS) -> DataFrame:
    """Feature rows tagged with their split; rows of unlisted days are dropped."""
    return features.withColumn("split", split_column(splits)).filter(F.col("split").isNotNull())


def configured_days(spark: SparkSession, splits=SPLITS) -> DataFrame:
    rows = [(name, int(d)) for name, days in splits for d in days]
    return spark.createDataFrame(rows, "split string, day int")


def missing_days(features: DataFrame, splits=SPLITS) -> DataFrame:
    """Configured (split, day) pairs with no feature row; observed days are folded first."""
    observed = features.groupBy("day").agg(F.count(F.lit(1)).alias("_n")).select("day")
    return configured_days(features.sparkSession, splits).join(observed, "day", "left_anti").select("split", "day")


def split_sizes(features: DataFrame, splits=SPLITS, day_rows: int = 1440) -> DataFrame:
    """Per split: rows, whole days (rows div 1440) and the configured days without rows."""
    spark = features.sparkSession
    per_day = features.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    cfg = configured_days(spark, splits)
    joined = cfg.join(per_day, "day", "left")
    out = joined.groupBy("split").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.array_sort(F.coalesce(F.collect_list(F.when(F.col("n").isNull(), F.col("day"))),
                                F.array().cast("array<int>"))).alias("missing_days"),
    )
    return out.select("split", "rows", (F.col("rows") / day_rows).cast("bigint").alias("whole_days"),
                      F.col("missing_days").cast("array<int>"))


def check_splits(sizes: DataFrame) -> list:
    """Warn about missing days and raise EmptySplit when a split has no rows (3 rows read)."""
    rows = sizes.collect()
    for r in rows:
        if r["missing_days"]:
            log.warning("split %s has no feature rows for days %s", r["split"], list(r["missing_days"]))
    empty = [r["split"] for r in rows if r["rows"] == 0]
    if empty:
        raise EmptySplit(f"splits without rows: {empty}")
    return rows


def scaler_stats(train: DataFrame, feature_sets=FEATURE_SETS) -> DataFrame:
    """Per (feature_set, position): feature, mean and population deviation (1 when it is 0).

    One aggregation over the training rows; the one-row result is unpivoted in Spark.
    """
    aggs = []
    for set_name, cols in feature_sets:
        for i, c in enumerate(cols):
            aggs += [F.avg(c).alias(f"m_{set_name}_{i}"), F.stddev_pop(c).alias(f"s_{set_name}_{i}")]
    one = train.agg(*aggs)
    entries = []
    for set_name, cols in feature_sets:
        for i, c in enumerate(cols):
            sd = F.col(f"s_{set_name}_{i}")
            entries.append(F.struct(
                F.lit(set_name).alias("feature_set"), F.lit(i).alias("position"), F.lit(c).alias("feature"),
                F.col(f"m_{set_name}_{i}").alias("mean"),
                F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale"),
            ))
    return one.select(F.inline(F.array(*entries)))


def stats_dict(stats: DataFrame) -> dict[str, dict[str, tuple[float, float]]]:
    """The statistics table as {feature_set: {feature: (mean, scale)}} (31 rows read)."""
    out: dict = {}
    for r in stats.collect():
        out.setdefault(r["feature_set"], {})[r["feature"]] = (r["mean"], r["scale"])
    return out


def scaled(c: str, mean_scale: tuple[float, float]):
    mean, scale = mean_scale
    return (F.col(c) - F.lit(mean)) / F.lit(scale)


def scaled_array(cols, stats: dict[str, tuple[float, float]]):
    """The scaled values of ``cols`` as one array column."""
    return F.array(*[scaled(c, stats[c]) for c in cols])


def class_weights(train: DataFrame, label: str = PRIMARY_LABEL) -> DataFrame:
    """Balanced weights n / (classes * n_class) per label value present."""
    per = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return per.select("label", "rows", (F.sum("rows").over(everything) /
                                        (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def sequence_windows(features: DataFrame, keys=(), length: int = SEQUENCE_LENGTH, cols=SEQUENCE_FEATURES,
                     label: str = PRIMARY_LABEL, stats: dict | None = None, part=("day",),
                     partitions: int | None = None) -> DataFrame:
    """Per row with at least ``length`` earlier rows in its series-day: those rows' vectors.

    seq holds ``length`` float vectors of ``cols`` from the preceding rows, oldest first (the
    row itself excluded); label is the row's own label. With ``stats`` the values are scaled
    first. Windows never cross a day or a series.

    ``partitions`` fixes the number of tasks of the window's own shuffle (no extra exchange).
    Windows are about thirty times larger than their input rows and are usually scored by
    CPU-heavy code next, so runtime coalescing by input bytes would leave cores idle.
    """
    keys = list(keys)
    vals = [scaled(c, stats[c]) if stats else F.col(c) for c in cols]
    vec = F.array(*[v.cast("float") for v in vals])
    w = Window.partitionBy(*keys, *part).orderBy("minute")
    if partitions:
        features = features.repartition(partitions, *keys, *part)
    df = features.withColumn("_pos", F.row_number().over(w) - 1)
    df = df.withColumn("seq", F.collect_list(vec).over(w.rowsBetween(-length, -1)))
    return df.filter(F.col("_pos") >= length).withColumn("label", F.col(label).cast("int")).drop("_pos")


def model_inputs(tagged: DataFrame, stats: dict, length: int = SEQUENCE_LENGTH,
                 label: str = PRIMARY_LABEL, keys=(), partitions: int | None = None) -> DataFrame:
    """Scaled tabular vector and scaled sequence window per row, aligned row for row.

    Rows are numbered within each (split, day); the first ``length`` rows of a day only feed
    the windows of later rows.
    """
    keys = list(keys)
    tab = F.array(*[scaled(c, stats["tabular"][c]) for c in TABULAR_FEATURES])
    df = tagged.withColumn("tab", tab)
    out = sequence_windows(df, keys, length, SEQUENCE_FEATURES, label, stats["sequence"], part=("split", "day"),
                           partitions=partitions)
    return out.select(*keys, "split", "day", "minute", "tab", "seq", "label")


__all__ = [
    "assign_split", "missing_days", "split_sizes", "check_splits", "scaler_stats", "stats_dict",
    "class_weights", "sequence_windows", "model_inputs", "day_window", "EmptySplit",
]
