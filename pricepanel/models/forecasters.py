"""Next-close forecasters on Spark MLlib: least squares, random forest and
gradient-boosted trees, with their saved form and manifests.

A fitted forecaster is a ``PipelineModel`` (feature assembly plus the
regressor) and a manifest: the ordered feature list, the metrics and, for
boosting, the kept round. Both are written with Spark's own writers, so any
executor can load them, and scoring is ``PipelineModel.transform`` - a
distributed map over the rows with no shuffle.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (GBTRegressionModel, GeneralizedLinearRegression, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pricepanel.models import binned_forest as bf
from pricepanel.models import binned_trees as bt
from pricepanel.operators.splits import LABEL, MODEL_FEATURES
from pricepanel.sources.workspace import new_run_dir

FEATURES_COL = "features"
CHECKPOINT_ROUNDS = 50

MANIFEST_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("metrics", T.StringType()),
    T.StructField("best_round", T.IntegerType()),
])


class NotFittedError(RuntimeError):
    """Scoring was asked of a forecaster that has not been fitted or loaded."""


@dataclass
class BoostingSettings:
    """Squared-error boosting: learning rate 0.05, up to 500 trees of at most 16
    leaves (depth 4), 7 of the 8 features drawn anew for each split, a new 80% sample
    of the rows every 5 rounds, and 50 rounds of patience on the validation RMSE."""

    step_size: float = 0.05
    max_rounds: int = 500
    max_depth: int = 4
    features_per_split: int = 7
    subsample: float = 0.8
    rounds_per_sample: int = 5
    patience: int = 50
    max_bins: int = 255
    seed: int = 42


@dataclass
class ForestSettings:
    """100 bootstrapped trees of depth at most 10, every feature considered at
    each split, seed 42. A node splits only when each child keeps at least 5
    rows, so no node with fewer than 10 rows is split."""

    num_trees: int = 100
    max_depth: int = 10
    min_child_rows: int = 5
    max_bins: int = 255
    seed: int = 42


def assembler(features: Sequence[str] = tuple(MODEL_FEATURES)) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error")


def linear_estimator(label: str = LABEL) -> LinearRegression:
    """Ordinary least squares with an intercept, no penalty, unscaled features.

    The normal-equation solver aggregates the Gram matrix across partitions
    in one pass, so its cost is linear in rows and tiny in features.
    """
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, solver="normal",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=False)


def forest_estimator(s: ForestSettings = ForestSettings()) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=LABEL, numTrees=s.num_trees,
                                 maxDepth=s.max_depth, minInstancesPerNode=s.min_child_rows,
                                 featureSubsetStrategy="all", bootstrap=True, maxBins=s.max_bins,
                                 seed=s.seed)


def tree_estimator(s: BoostingSettings, depth: int, label: str, seed: int) -> RandomForestRegressor:
    """One regression tree; the forest estimator alone can sample features per split."""
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label, predictionCol="step", numTrees=1,
                                 maxDepth=depth, featureSubsetStrategy=str(s.features_per_split), subsamplingRate=1.0,
                                 bootstrap=False, maxBins=s.max_bins, seed=seed)


@dataclass
class Forecaster:
    """A named model with its features; ``predict`` raises until it is fitted or loaded."""

    name: str
    features: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))
    model: PipelineModel | None = None
    metrics: dict | None = None
    best_round: int | None = None

    def predict(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        if self.model is None:
            raise NotFittedError(f"model '{self.name}' must be fitted before predicting")
        scored = self.model.transform(rows).drop(FEATURES_COL)
        return scored if out == "prediction" else scored.withColumnRenamed("prediction", out)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Model first, manifest last: a present manifest marks a complete save.

        ``folder`` must not hold a save yet; nothing existing is replaced.
        """
        if self.model is None:
            raise NotFittedError(f"model '{self.name}' must be fitted before saving")
        self.model.write().save(os.path.join(folder, "model"))
        manifest = [(self.name, list(self.features), json.dumps(self.metrics) if self.metrics else None,
                     self.best_round)]
        spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            os.path.join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    try:
        row = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(folder, "manifest")).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return {
        "model": row["model"],
        "features": list(row["features"]) if row["features"] else None,
        "metrics": json.loads(row["metrics"]) if row["metrics"] else None,
        "best_round": row["best_round"],
    }


def load(spark: SparkSession, folder: str, name: str) -> Forecaster | None:
    """A saved forecaster, or None when nothing complete is stored there.

    A missing feature list means the default eight features.
    """
    manifest = read_manifest(spark, folder)
    if manifest is None:
        return None
    model = PipelineModel.load(os.path.join(folder, "model"))
    return Forecaster(name=manifest["model"] or name, features=manifest["features"] or list(MODEL_FEATURES),
                      model=model, metrics=manifest["metrics"], best_round=manifest["best_round"])


def fit_linear(train: DataFrame, name: str = "linear", label: str = LABEL,
               features: Sequence[str] = tuple(MODEL_FEATURES)) -> Forecaster:
    model = Pipeline(stages=[assembler(features), linear_estimator(label)]).fit(train)
    return Forecaster(name=name, features=list(features), model=model)


def fit_forest(train: DataFrame, s: ForestSettings = ForestSettings()) -> Forecaster:
    """The forest of ``forest_estimator``, grown over rows whose features are cut into bins once.

    A row's draws depend on all its values, so they don't change with the partitions.
    """
    va = assembler()
    rows = va.transform(train).where(F.col(LABEL).isNotNull()).select(
        vector_to_array(FEATURES_COL).alias("x"), F.col(LABEL).cast("double").alias("y"),
        F.xxhash64("name", "date", *MODEL_FEATURES, LABEL).alias("row"))
    forest = bf.fit(rows, forest_estimator(s), len(MODEL_FEATURES), new_run_dir(train.sparkSession, "forest"))
    return Forecaster(name="forest", model=PipelineModel(stages=[va, forest]))


def fit_direction(train: DataFrame, label: str, name: str = "direction") -> Forecaster:
    """Logistic regression without penalty; its prediction is the chance that ``label`` is 1.

    Newton steps reach the fit of greatest likelihood closely even though the price
    features are almost copies of each other.
    """
    logit = GeneralizedLinearRegression(featuresCol=FEATURES_COL, labelCol=label, family="binomial", link="logit",
                                        regParam=0.0, maxIter=50, tol=1e-10)
    return Forecaster(name=name, model=Pipeline(stages=[assembler(), logit]).fit(train))


@dataclass
class BoostingFit:
    forecaster: Forecaster
    curve: list[tuple[int, float, float]]
    best_round: int


def fit_boosted(train: DataFrame, valid: DataFrame, s: BoostingSettings = BoostingSettings()) -> BoostingFit:
    """Boosting with early stopping on a validation set taken from the training side.

    Each round fits one tree on what the rounds before left over, and measures both
    sides. Rounds end ``patience`` after the lowest validation RMSE (the earliest on
    ties), and the trees up to that one are kept, behind a single leaf that holds the
    mean label. Features are cut into bins once, and the binned rows stay in memory; every
    ``CHECKPOINT_ROUNDS`` they are written to the checkpoint folder, so plans stay short
    and lost executors cost little.
    """
    va, spark = assembler(), train.sparkSession
    rows = va.transform(train.withColumn("valid", F.lit(False)).unionByName(valid.withColumn("valid", F.lit(True))))
    mean = tree_estimator(s, 0, LABEL, s.seed).fit(rows.where("not valid"))._java_obj.trees()[0]
    rows = rows.select(vector_to_array(FEATURES_COL).alias("x"), "valid", F.xxhash64("name", "date").alias("row"),
                       (F.col(LABEL).cast("double") - F.lit(mean.rootNode().prediction())).alias("left"))
    cuts = bt.bin_cuts(rows.where("not valid"), len(MODEL_FEATURES), s.max_bins)
    blocks = bt.with_tree(bt.binned_blocks(rows, cuts), None, 0.0, (s.subsample, s.seed, 0))
    root = bt.total(blocks, lambda block: [bt.node_table(block, [])])[0]
    trees, curve = [], []
    best, best_rmse = 0, math.inf
    for r in range(1, s.max_rounds + 1):
        tree = bt.grow(blocks, root, s.max_depth, s.features_per_split, s.seed + r)
        before = blocks
        new_sample = (s.subsample, s.seed, r // s.rounds_per_sample) if r % s.rounds_per_sample == 0 else None
        blocks = bt.with_tree(before, tree, s.step_size, new_sample)
        if r % CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()
        root, sides, tree.squares = bt.total(blocks, lambda block: [bt.node_table(block, []), bt.errors(block), block[-1]])
        before.unpersist()
        trees.append(tree)
        train_rmse, valid_rmse = (math.sqrt(square / n) if n else None for n, square in sides.tolist())
        curve.append((r, train_rmse, valid_rmse))
        if (valid_rmse if valid_rmse is not None else math.inf) < best_rmse or not best:
            best, best_rmse = r, valid_rmse if valid_rmse is not None else math.inf
        if r - best >= s.patience:
            break
    blocks.unpersist()
    as_model = bt.ModelTrees(spark, cuts)
    kept = [mean, *[as_model(tree) for tree in trees[:best]]]
    model = PipelineModel(stages=[va, _ensemble(spark, kept, [1.0] + [s.step_size] * best)])
    return BoostingFit(Forecaster(name="boosted", model=model, best_round=best), curve, best)


def _ensemble(spark: SparkSession, trees: list, weights: list[float]) -> GBTRegressionModel:
    """Fitted trees as one MLlib model, which scores, saves and loads like any other."""
    gateway, ml = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.spark.ml.regression
    tree_array = gateway.new_array(ml.DecisionTreeRegressionModel, len(trees))
    weight_array = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        tree_array[i], weight_array[i] = tree, weight
    model = GBTRegressionModel(ml.GBTRegressionModel(f"boosted_{uuid.uuid4().hex[:12]}", tree_array, weight_array,
                                                     len(MODEL_FEATURES)))
    model._resetUid(model._java_obj.uid())
    return model.setFeaturesCol(FEATURES_COL)


def linear_coefficients(f: Forecaster) -> list[tuple[str, float]]:
    if f.model is None:
        raise NotFittedError(f"model '{f.name}' must be fitted first")
    lr = f.model.stages[-1]
    return list(zip(f.features, [float(c) for c in lr.coefficients]))


def tree_importances(f: Forecaster) -> list[tuple[str, float]]:
    if f.model is None:
        raise NotFittedError(f"model '{f.name}' must be fitted first")
    imp = f.model.stages[-1].featureImportances
    return [(name, float(imp[i])) for i, name in enumerate(f.features)]


def boosted_split_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature index: number of splits and total loss reduction in a saved ensemble.

    Reads the node table MLlib writes for a tree ensemble (``treeID`` and
    ``nodeData``). A node's gain is its impurity decrease per row, so the loss
    reduction of a split is the gain times the node's (weighted) row count.
    """
    nodes = spark.read.parquet(os.path.join(folder, "model", "stages", "1_*", "data"))
    internal = nodes.where(F.col("nodeData.leftChild") >= 0)
    return internal.groupBy(F.col("nodeData.split.featureIndex").alias("feature_index")).agg(
        F.count(F.lit(1)).cast("double").alias("split"),
        F.sum(F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0]).alias("gain"),
    )
