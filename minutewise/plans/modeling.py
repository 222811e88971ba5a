"""Dataset and scoring jobs: splits, scaling statistics, class weights, windows, network scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.config import SPLITS, TRAIN_DAYS
from minutewise.operators import datasets as ds
from minutewise.operators import sequence_net as net
from minutewise.plans.ingest import feature_table
from minutewise.session import fresh_path, task_parallelism, write_table
from minutewise.sources import tables


def features_written(spark: SparkSession, tables_dir: str, keys=()) -> DataFrame:
    """The feature table, written partitioned by day and read back (reused by several steps)."""
    return write_table(feature_table(spark, tables_dir, keys), fresh_path(spark, "features"), partition_by=("day",))


def split_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes with missing days; tagged rows are written, empty splits raise."""
    ft = features_written(spark, tables_dir)
    write_table(ds.assign_split(ft), fresh_path(spark, "split_rows"), partition_by=("split", "day"))
    sizes = ds.split_sizes(ft)
    ds.check_splits(sizes)
    return sizes


def missing_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.missing_days(feature_table(spark, tables_dir))


def _train(features: DataFrame) -> DataFrame:
    return features.filter(F.col("day").isin(list(TRAIN_DAYS)))


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.scaler_stats(_train(feature_table(spark, tables_dir)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.class_weights(_train(feature_table(spark, tables_dir)))


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled 30-step windows per function and day with the next row's five-minute label."""
    ft = feature_table(spark, tables_dir, ("funcName",))
    return ds.sequence_windows(ft, ("funcName",)).select("funcName", "day", "minute", "seq", "label")


def model_inputs_with_stats(spark: SparkSession, tables_dir: str, splits=SPLITS, partitions: int | None = None):
    """Scaled model inputs and the statistics table they were scaled with (which is written)."""
    ft = features_written(spark, tables_dir)
    stats_df = write_table(ds.scaler_stats(_train(ft)), fresh_path(spark, "scaler_stats"))
    stats = ds.stats_dict(stats_df)
    return ds.model_inputs(ds.assign_split(ft, splits), stats, partitions=partitions), stats_df


def prepare_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs, _ = model_inputs_with_stats(spark, tables_dir)
    return inputs


def score_with_lstm_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared sequences scored with the supplied bidirectional recurrent classifier."""
    inputs, _ = model_inputs_with_stats(spark, tables_dir, partitions=task_parallelism(spark))
    weights = net.weights_from_table(tables.lstm_weights(spark, tables_dir))
    return net.score_windows(inputs, weights, keep=("split", "day", "minute"))


def score_sequences_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every function's windows, scaled with pooled training statistics, scored by the network."""
    ft = write_table(feature_table(spark, tables_dir, ("funcName",)), fresh_path(spark, "features_by_function"),
                     partition_by=("day",))
    stats = ds.stats_dict(ds.scaler_stats(_train(ft), (("sequence", ds.SEQUENCE_FEATURES),)))
    windows = ds.sequence_windows(ft, ("funcName",), stats=stats["sequence"], partitions=task_parallelism(spark))
    weights = net.weights_from_table(tables.lstm_weights(spark, tables_dir))
    return net.score_windows(windows, weights, keep=("funcName", "day", "minute", "label")).select(
        "funcName", "day", "minute", "prob", "label")
