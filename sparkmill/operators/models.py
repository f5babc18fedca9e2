"""Classifiers and their descriptions, on Spark ML.

Trees and forests use Gini impurity, depth at most 5 and 32 bins (Spark's defaults) unless told otherwise;
forests bootstrap, always take a seed so that results repeat across processes, and cache each row's
node ids between levels instead of re-walking every tree for every row. Training is distributed
by Spark ML, which caches its own binned copy of the training rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       NaiveBayesModel, RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.metrics import accuracy, majority_share


def decision_tree(features: str = "features", label: str = "label", max_depth: int = 5, max_bins: int = 32,
                  seed: int = 7) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)


def random_forest(features: str = "features", label: str = "label", num_trees: int = 20, max_depth: int = 5,
                  max_bins: int = 32, seed: int = 7) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, bootstrap=True, seed=seed,
                                  cacheNodeIds=True)


def naive_bayes(features: str = "features", label: str = "label", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes with add-``smoothing`` estimates; features must be non-negative counts."""
    return NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing, modelType="multinomial")


def logistic_regression(features: str = "features", label: str = "label", penalty: float = 0.001) -> LogisticRegression:
    """Minimises the mean log loss plus ``penalty`` / 2 times the squared weights of the standardised features."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=penalty, elasticNetParam=0.0,
                              standardization=True, maxIter=1000, tol=1e-12)


def odds_ratios(rows: DataFrame, names: Sequence[str], features: str = "features", label: str = "label",
                penalty: float = 0.001) -> DataFrame:
    """How much one standard deviation more of each feature multiplies the odds of label 1, all others held equal.

    The model is a logistic regression that minimises the mean log loss plus ``penalty`` / 2 times the squared
    weights of the features in units of their standard deviation (divisor n - 1). ``names`` are those of the
    vector's positions. A constant feature has an odds ratio of 1; without rows there is nothing to return.
    """
    spread = rows.agg(Summarizer.std(F.col(features)).alias("std")).first().std
    fitted = spread is not None and len(spread) and logistic_regression(features, label, penalty).fit(rows)
    ratios = [(n, math.exp(w * s)) for n, w, s in zip(names, fitted.coefficients, spread, strict=True)] if fitted else []
    return rows.sparkSession.createDataFrame(ratios, "feature string, odds_ratio double")


def fit_pipeline(train: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit indexers, encoders, assembler and classifier as one unit on the training rows.

    Rows are dealt out and ordered by their content, so a model depends neither on the table's files nor on
    the cores at hand. They are kept while the stages are fitted, since each stage reads them again.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = F.xxhash64(*train.columns)
    rows = train.repartition(parts, content).sortWithinPartitions(content).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=list(stages)).fit(rows)
    finally:
        rows.unpersist()


def label_texts(model: PipelineModel, indexed_label: str) -> list[str] | None:
    """The labels, in index order, of the pipeline's indexer that writes ``indexed_label`` (None if none)."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOrDefault("outputCol") == indexed_label:
            return list(stage.labels)
    return None


def score_table(model: PipelineModel, df: DataFrame, labels: Sequence[str] | None = None,
                prediction: str = "prediction", output: str = "predicted_label") -> DataFrame:
    """Score ``df`` with the fitted pipeline. With ``labels`` (see ``label_texts``) the predicted index is
    also given back as the label text in ``output``; an index past the labels fails the job."""
    scored = model.transform(df)
    if labels is None:
        return scored
    return IndexToString(inputCol=prediction, outputCol=output, labels=list(labels)).transform(scored)


def prediction_counts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(prediction).agg(F.count(F.lit(1)).alias("n"))


def classifier_of(model):
    if isinstance(model, PipelineModel):
        return model.stages[-1]
    return model


def model_summary(spark: SparkSession, model) -> DataFrame:
    """One row describing a fitted classifier: kind, classes, features, trees, depth and nodes."""
    m = classifier_of(model)
    if isinstance(m, DecisionTreeClassificationModel):
        row = ("decision_tree", m.numClasses, m.numFeatures, 1, m.depth, m.numNodes)
    elif isinstance(m, RandomForestClassificationModel):
        trees = m.trees
        row = ("random_forest", m.numClasses, m.numFeatures, m.getNumTrees,
               max(t.depth for t in trees), m.totalNumNodes)
    elif isinstance(m, NaiveBayesModel):
        row = ("naive_bayes", m.numClasses, m.numFeatures, 0, 0, 0)
    else:
        raise TypeError(f"cannot describe {type(m).__name__}")
    return spark.createDataFrame([row], "kind string, classes int, features int, trees int, depth int, nodes int")


def naive_bayes_parameters(spark: SparkSession, model) -> DataFrame:
    """One row per label: ``log_prior`` and the ``log_likelihood`` array of the fitted model."""
    m = classifier_of(model)
    pi = m.pi.toArray().tolist()
    theta = m.theta.toArray().tolist()
    rows = [(float(c), float(pi[c]), [float(x) for x in theta[c]]) for c in range(len(pi))]
    return spark.createDataFrame(rows, "label double, log_prior double, log_likelihood array<double>")


@dataclass
class ModelRun:
    """A fitted workflow: the model, the held-out predictions and how they score."""

    model: PipelineModel
    predictions: DataFrame
    label: str
    prediction: str = "prediction"

    def accuracy(self) -> DataFrame:
        """One row: ``accuracy`` and ``error`` on the held-out rows."""
        return accuracy(self.predictions, self.label, self.prediction)

    def majority_share(self) -> DataFrame:
        return majority_share(self.predictions, self.label)

    def prediction_counts(self) -> DataFrame:
        return prediction_counts(self.predictions, self.prediction)

    def summary(self, spark: SparkSession) -> DataFrame:
        return model_summary(spark, self.model)
