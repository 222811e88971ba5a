"""Cold-start forecasts made while the trace arrives, with a forest trained beforehand.

Minutes are counted and closed as in ``minute_counts``. A closed minute never changes, and a function's minutes close
in order, so each is scored in the batch that closes it. Its features need the rows before it in the same
function-day; the last ones of every day that can still get minutes are kept from batch to batch. State and
forecasts are written per batch id, after the counts of that batch, so a batch that runs again replaces its own
output. The minutes still open when the stream has ended are scored by ``flush_forecasts``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minutewise.config import TABULAR_FEATURES, TEST_DAYS, VAL_DAYS
from minutewise.functions.columns import minute_start_timestamp, ratio
from minutewise.operators.datasets import scaled_array
from minutewise.operators.features import TRAILING_ROWS, trailing_features
from minutewise.operators.pooled_forest import PooledForest
from minutewise.streaming import minute_counts
from minutewise.streaming import state as st

SCORED_DAYS = VAL_DAYS + TEST_DAYS
WHOLE_NUMBERS = ("hour", "is_business", "day_of_week")

HISTORY_SCHEMA = T.StructType([
    T.StructField("funcName", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("cold", T.LongType()),
    T.StructField("cold_rate", T.DoubleType()),
])
FORECAST_SCHEMA = T.StructType([
    *HISTORY_SCHEMA.fields[:3],
    *[T.StructField(c, T.IntegerType() if c in WHOLE_NUMBERS else T.DoubleType()) for c in TABULAR_FEATURES],
    T.StructField("prob", T.DoubleType()),
])


@dataclass
class Scorer:
    """A trained forest and the mean and scale of each tabular feature."""

    forest: PooledForest
    scaling: dict[str, tuple[float, float]]

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(spark, f"{path}/forest")
        rows = [(name, *map(float, values)) for name, values in self.scaling.items()]
        spark.createDataFrame(rows, "feature string, mean double, scale double").coalesce(1).write.parquet(f"{path}/scaling")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Scorer:
        scaling = {r.feature: (r["mean"], r["scale"]) for r in spark.read.parquet(f"{path}/scaling").collect()}
        return Scorer(PooledForest.load(spark, f"{path}/forest"), scaling)

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (funcName, day, minute and the features) as forecasts."""
        prob = self.forest.probability(scaled_array(TABULAR_FEATURES, self.scaling))
        scored = rows.select(*FORECAST_SCHEMA.fieldNames()[:-1], prob.alias("prob"))
        return scored.select(*[F.col(f.name).cast(f.dataType) for f in FORECAST_SCHEMA])


def score_closed(spark: SparkSession, closed: DataFrame, batch_id: int, out_path: str, scorer: Scorer, days=SCORED_DAYS,
                 horizon=None) -> None:
    """Write forecasts for the ``closed`` minutes of a batch, and the rows that later minutes need.

    A day is forgotten once ``horizon``, the latest landing time seen, is past its last minute's deadline.
    """
    history_root = f"{out_path}/_history"
    before = st.read_version(spark, history_root, batch_id - 1, HISTORY_SCHEMA)
    new = closed.where(F.col("day").isin(list(days))).select(
        "funcName", "day", "minute", "total", "cold", ratio("cold", "total").alias("cold_rate"), F.lit(True).alias("new"))
    rows = before.withColumn("new", F.lit(False)).unionByName(new).persist()
    features = trailing_features(rows, ("funcName",)).where("new AND cold_rate IS NOT NULL")
    scorer.score(features).write.mode("overwrite").parquet(f"{out_path}/forecasts/batch_id={batch_id}")

    last_deadline = F.timestamp_add("MINUTE", F.lit(1 + minute_counts.LATENESS_MINUTES), minute_start_timestamp("day", F.lit(1439)))
    live = rows if horizon is None else rows.where(last_deadline >= F.lit(horizon))
    latest_first = Window.partitionBy("funcName", "day").orderBy(F.desc("minute"))
    kept = live.withColumn("place", F.row_number().over(latest_first)).where(F.col("place") < TRAILING_ROWS)
    st.write_version(kept.select(*HISTORY_SCHEMA.fieldNames()), history_root, batch_id)
    rows.unpersist()


def start_forecasts(lines: DataFrame, out_path: str, checkpoint: str, scorer_path: str, days=SCORED_DAYS,
                    available_now: bool = True):
    """Start the stream over landed trace lines; forecasts of ``days`` land in ``out_path/forecasts``."""
    spark = lines.sparkSession
    scorer = Scorer.load(spark, scorer_path)

    def body(batch: DataFrame, batch_id: int) -> None:
        minute_counts.merge_batch(spark, batch, batch_id, out_path)
        closed = spark.read.schema(minute_counts.OPEN_SCHEMA).parquet(f"{out_path}/minutes/batch_id={batch_id}")
        progress = st.read_version(spark, f"{out_path}/_progress", batch_id, minute_counts.PROGRESS_SCHEMA).first()
        score_closed(spark, closed, batch_id, out_path, scorer, days, progress["max_landed"])

    writer = lines.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush_forecasts(spark: SparkSession, out_path: str, scorer_path: str, days=SCORED_DAYS) -> None:
    """After the stream has ended, score every minute still open. A second call changes nothing."""
    last = st.latest_version(spark, f"{out_path}/_progress")
    still_open = st.read_version(spark, f"{out_path}/_open", last, minute_counts.OPEN_SCHEMA)
    score_closed(spark, still_open, last + 1, out_path, Scorer.load(spark, scorer_path), days)


def forecasts(spark: SparkSession, out_path: str) -> DataFrame:
    """All forecasts made so far."""
    schema = T.StructType([*FORECAST_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{out_path}/forecasts").select(*FORECAST_SCHEMA.fieldNames())
