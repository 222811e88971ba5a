"""Ranking and decision metrics computed per group over (label, score) rows.

Exact AUC needs, for every positive, the number of negatives scoring below it. A single running
sum over a group's sorted scores would put the whole group in one task, so scores are first
folded to one row per distinct score, then cut into score buckets (a monotone function of the
score): each bucket gets the count of negatives below it from a small per-bucket table, and the
running sum only runs inside a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutewise.functions.columns import ratio

SCORE_BUCKETS = 4096


def score_bucket(score: str | Column, buckets: int = SCORE_BUCKETS) -> Column:
    """Monotone bucket of a score; probabilities spread evenly, other scores clip to the ends."""
    s = F.col(score) if isinstance(score, str) else score
    return F.least(F.greatest(F.floor(s * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def score_ladder(df: DataFrame, by, score: str, label: str, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per (by, distinct score) with counts below it and its neighbour below.

    Columns: *by, score, pos, neg, pos_below, neg_below (rows with a strictly lower score),
    lower_pos, lower_neg (counts at the next lower distinct score, NULL at the lowest),
    is_lowest, is_highest, P, N (group totals).
    """
    by = list(by)
    per_score = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    ).withColumn("_b", score_bucket("score", buckets))

    per_bucket = per_score.groupBy(*by, "_b").agg(
        F.sum("pos").alias("bpos"),
        F.sum("neg").alias("bneg"),
        F.max_by(F.struct("pos", "neg"), "score").alias("top"),
    )
    wb = Window.partitionBy(*by).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    per_bucket = per_bucket.select(
        *by, "_b",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("pos_off"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("neg_off"),
        F.lag("top").over(wb).alias("prev_top"),
        (F.col("_b") == F.max("_b").over(whole)).alias("last_bucket"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"),
    )
    wi = Window.partitionBy(*by, "_b").orderBy("score")
    inner_before = wi.rowsBetween(Window.unboundedPreceding, -1)
    lad = per_score.select(
        *by, "_b", "score", "pos", "neg",
        F.coalesce(F.sum("pos").over(inner_before), F.lit(0)).alias("pos_in"),
        F.coalesce(F.sum("neg").over(inner_before), F.lit(0)).alias("neg_in"),
        F.lag(F.struct("pos", "neg")).over(wi).alias("lower_in"),
        F.lead("score").over(wi).isNull().alias("top_in_bucket"),
    ).join(per_bucket, [*by, "_b"], "inner")
    lower = F.coalesce(F.col("lower_in"), F.col("prev_top"))
    return lad.select(
        *by, "score", "pos", "neg",
        (F.col("pos_off") + F.col("pos_in")).alias("pos_below"),
        (F.col("neg_off") + F.col("neg_in")).alias("neg_below"),
        lower["pos"].alias("lower_pos"),
        lower["neg"].alias("lower_neg"),
        lower.isNull().alias("is_lowest"),
        (F.col("top_in_bucket") & F.col("last_bucket")).alias("is_highest"),
        "P", "N",
    )


def roc_auc(df: DataFrame, label: str, score: str, by=(), buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Exact tie-aware AUC per group: columns *by, rows, positives, auc.

    auc is the share of (positive, negative) pairs where the positive scores higher, ties
    counting one half; NULL when a group holds one class only.
    """
    by = list(by)
    lad = score_ladder(df, by, score, label, buckets)
    part = lad.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N")))
    return part.select(*by, (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
                       F.col("P").cast("bigint").alias("positives"), auc.alias("auc"))


def approx_roc_auc(df: DataFrame, label: str, score: str, by=(), bins: int = 1 << 20) -> DataFrame:
    """AUC from a fixed histogram of scores: columns *by, rows, positives, auc.

    Scores are binned into ``bins`` equal bins over [0, 1] (clipped outside); pairs inside one
    bin count one half. The aggregation is a plain partial/final hash aggregate whose size is
    bounded by the bin count, independent of the row count and of the data's order. The error
    is at most (pairs of a positive and a negative sharing a bin with different scores) /
    (2 P N); with probabilities on a 1e-4 grid and 2^20 bins no two distinct scores share a bin.
    """
    by = list(by)
    hist = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        *by, score_bucket(score, bins).alias("_bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    w = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    part = hist.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N")))
    return part.select(*by, (F.col("P") + F.col("N")).cast("bigint").alias("rows"),
                       F.col("P").cast("bigint").alias("positives"), auc.alias("auc"))


def roc_points(df: DataFrame, label: str, score: str, by=(), buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Thinned ROC points per group: columns *by, threshold, fpr, tpr.

    Per distinct score in descending order, FP and TP count rows scoring at or above it. The
    first and last points are kept, and any point where the second difference of FP or of TP is
    non-zero, i.e. where the (positives, negatives) pair at the next lower score differs from
    this score's pair. The origin is added with a NULL threshold.
    """
    by = list(by)
    lad = score_ladder(df, by, score, label, buckets)
    changed = (F.col("lower_pos") != F.col("pos")) | (F.col("lower_neg") != F.col("neg"))
    keep = F.col("is_highest") | F.col("is_lowest") | changed
    pts = lad.filter(keep).select(
        *by,
        F.col("score").cast("double").alias("threshold"),
        ratio(F.col("N") - F.col("neg_below"), "N").alias("fpr"),
        ratio(F.col("P") - F.col("pos_below"), "P").alias("tpr"),
    )
    origin = lad.groupBy(*by).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *by, F.lit(None).cast("double").alias("threshold"),
        ratio(F.lit(0), "N").alias("fpr"), ratio(F.lit(0), "P").alias("tpr"),
    )
    return origin.unionByName(pts)


def decision(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when the score is at least the threshold."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= threshold, 1).otherwise(0)


def confusion_counts(df: DataFrame, label: str, pred: str | Column, by=()) -> DataFrame:
    p = F.col(pred) if isinstance(pred, str) else pred
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y != 1)).alias("fp"),
        F.count_if((p != 1) & (y == 1)).alias("fn"),
        F.count_if((p != 1) & (y != 1)).alias("tn"),
    )


def precision_recall_f1() -> dict[str, Column]:
    """precision, recall and F1 of class 1 from tp/fp/fn; 0 when a denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": F.coalesce(ratio(tp, tp + fp), F.lit(0.0)),
        "recall": F.coalesce(ratio(tp, tp + fn), F.lit(0.0)),
        "f1": F.coalesce(ratio(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
    }


def classification_metrics(df: DataFrame, label: str, score: str, by=(), threshold: float = 0.5) -> DataFrame:
    """Confusion counts and precision, recall, F1 at ``score >= threshold``, per group."""
    out = confusion_counts(df, label, decision(score, threshold), by)
    return out.withColumns(precision_recall_f1())


def long_scores(df: DataFrame, models: dict[str, str], keep=()) -> DataFrame:
    """Unpivot score columns to (model, prob) rows: ``models`` maps model name -> column."""
    entries = [F.struct(F.lit(name).alias("model"), F.col(c).cast("double").alias("prob")) for name, c in models.items()]
    return df.select(*keep, F.inline(F.array(*entries)))


def multi_horizon_auc(rows: DataFrame, models: dict[str, str], labels: dict[int, str]) -> DataFrame:
    """Rows, positives and AUC of each model's probability column against the label column of each horizon in minutes."""
    horizons = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(c).alias("y")) for h, c in labels.items()])
    long = long_scores(rows.select("*", F.inline(horizons)), models, keep=("horizon", "y"))
    return roc_auc(long, "y", "prob", by=("model", "horizon")).select("model", F.col("horizon").cast("int"), "rows", "positives", "auc")
