"""Model training and scoring on MLlib: a class-balanced forest and a sequence classifier.

The forest trains on the scaled tabular vector of every training row. The sequence classifier
is a multilayer perceptron over the flattened 30 x 7 window; MLlib has no recurrent network, so
this is a different model family from the recurrent classifier scored in ``sequence_net``. It is
trained in rounds ("epochs") of a few optimiser iterations, each warm-started from the previous
weights; after each round the exact validation AUC is computed in Spark and the early-stopping
rule (smoothed AUC, patience) decides when to stop and which round's weights to keep. Only the
model weights and one history row per round reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.config import FOREST, MAX_EPOCHS, PATIENCE, SMOOTHING, TABULAR_FEATURES

log = logging.getLogger(__name__)


def forest_training_rows(train: DataFrame, stats: dict, weights: dict[int, float], label: str = "target_5min") -> DataFrame:
    """Scaled tabular vector, label and class weight of every training row."""
    tab = F.array(*[(F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in TABULAR_FEATURES])
    w = None
    for value, weight in weights.items():
        cond = F.col(label) == value
        w = F.when(cond, F.lit(float(weight))) if w is None else w.when(cond, F.lit(float(weight)))
    return train.select(array_to_vector(tab).alias("features"), F.col(label).cast("double").alias("label"),
                        w.alias("weight"))


def fit_forest(rows: DataFrame, num_trees: int = FOREST["num_trees"], max_depth: int = FOREST["max_depth"],
               seed: int = FOREST["seed"], features_per_split: str = FOREST["features_per_split"],
               node_memory_mb: int = 1024, cache_node_ids: bool = True):
    """Class-balanced random forest (weights in ``weight``) on ``features`` / ``label``.

    MLlib grows all trees level by level, one pass over the data per group of nodes whose split
    statistics fit in ``node_memory_mb``; a larger budget means fewer passes for 300 trees.
    ``cache_node_ids`` keeps each row's current node between passes instead of re-walking the trees.
    """
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                featureSubsetStrategy=features_per_split, weightCol="weight",
                                featuresCol="features", labelCol="label",
                                maxMemoryInMB=node_memory_mb, cacheNodeIds=cache_node_ids)
    return rf.fit(rows)


def score_vectors(model, df: DataFrame, vector: DataFrame | None = None, features_col: str = "features",
                  keep=()) -> DataFrame:
    """Probability of class 1 for each row of ``df`` (which holds ``features_col``)."""
    out = model.transform(df.select(*keep, features_col))
    return out.select(*keep, vector_to_array("probability")[1].alias("prob"))


def top_features(model: RandomForestClassificationModel, spark: SparkSession, names=TABULAR_FEATURES,
                 k: int = 10) -> DataFrame:
    """The k features with the largest impurity importance (normalised to sum 1), ties by name."""
    imp = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance").filter(F.col("rank") <= k)


@dataclass
class SequenceRun:
    model: MultilayerPerceptronClassificationModel
    history: list  # (epoch, train_loss, val_auc)
    best_epoch: int | None
    stop_epoch: int


def flat_windows(windows: DataFrame, keep=()) -> DataFrame:
    """A window (steps x features) flattened into one vector, oldest step first."""
    return windows.select(*keep, array_to_vector(F.flatten("seq")).alias("features"),
                          F.col("label").cast("double").alias("label"))


def fit_sequence_model(train: DataFrame, val: DataFrame, hidden=(64, 32), iterations_per_epoch: int = 5,
                       max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE, smooth: int = SMOOTHING,
                       seed: int = 42, block_size: int = 128) -> SequenceRun:
    """Train the perceptron in warm-started rounds and keep the best round by validation AUC.

    ``train`` and ``val`` hold ``features`` (flattened windows) and ``label``. The stopping rule
    matches ``select_checkpoint``: a round improves when its AUC, averaged over the last
    ``smooth`` rounds, beats the best so far (which starts at 0); training stops after
    ``patience`` rounds in a row without improvement and keeps the last improving round.
    """
    n_in = len(train.select("features").first()["features"])
    layers = [n_in, *hidden, 2]
    train = train.persist()
    val = val.persist()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label", numBins=0)
    both_classes = val.select("label").distinct().count() == 2
    weights = None
    history, aucs = [], []
    best, best_model, best_epoch, streak = 0.0, None, None, 0
    model = None
    epoch = 0
    for epoch in range(1, max_epochs + 1):
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=iterations_per_epoch, seed=seed,
                                             blockSize=block_size, featuresCol="features", labelCol="label")
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        objective = model.summary().objectiveHistory
        loss = objective[-1] if objective else None
        scored = score_vectors(model, val, keep=("label",))
        auc = evaluator.evaluate(scored) if both_classes else None
        history.append((epoch, loss, auc))
        aucs.append(auc)
        recent = [a for a in aucs[-smooth:] if a is not None]
        smoothed = sum(recent) / len(recent) if recent else None
        if smoothed is not None and smoothed > best:
            best, best_model, best_epoch, streak = smoothed, model, epoch, 0
        else:
            streak += 1
        log.info("epoch %d loss %s val_auc %s smoothed %s", epoch, loss, auc, smoothed)
        if streak >= patience:
            break
    train.unpersist()
    val.unpersist()
    return SequenceRun(best_model or model, history, best_epoch, epoch)


def history_frame(spark: SparkSession, run: SequenceRun, run_id: str, model_name: str = "mlp") -> DataFrame:
    rows = [(run_id, model_name, e, float(loss) if loss is not None else None, auc) for e, loss, auc in run.history]
    return spark.createDataFrame(rows, "run_id string, model string, epoch int, train_loss double, val_auc double")
