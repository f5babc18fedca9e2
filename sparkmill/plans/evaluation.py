"""Held-out evaluation of every classification workflow: an accuracy report and confusion counts.

Each workflow is fitted as its own job would fit it (same split, seed and stages) and scored on its test
side; the accuracy report has one row per workflow with its model kind, number of test rows, accuracy,
error and the majority-class share that a useful model must beat, and the confusion report one row per
workflow and (actual, predicted) pair that occurs, with labels as the model sees them (the index where
a workflow indexes its label, the value itself otherwise). The absence workflows use the label as one of
their features, so their accuracy says nothing about predictive power; ``label_in_features`` marks them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import metrics
from sparkmill.operators.models import ModelRun
from sparkmill.plans import absence, diabetes, stroke, tumor, zoo


def summary_row(run: ModelRun, workflow: str, kind: str, label_in_features: bool = False) -> DataFrame:
    """The held-out summary of one fitted workflow, named."""
    return metrics.holdout_summary(run.predictions, run.label, run.prediction).select(
        F.lit(workflow).alias("workflow"), F.lit(kind).alias("model"), "test_rows", "accuracy", "error",
        "majority_share", F.lit(label_in_features).alias("label_in_features"))


def confusion_rows(run: ModelRun, workflow: str, kind: str, label_in_features: bool = False) -> DataFrame:
    """Held-out confusion counts of one fitted workflow, named: one row per (actual, predicted) pair."""
    counts = metrics.confusion_matrix(run.predictions, run.label, run.prediction)
    return counts.select(F.lit(workflow).alias("workflow"), F.lit(kind).alias("model"),
                         F.col("actual").cast("double").alias("actual"),
                         F.col("predicted").cast("double").alias("predicted"), "n",
                         F.lit(label_in_features).alias("label_in_features"))


def fitted_workflows(spark: SparkSession, folder: str):
    """``(workflow, model kind, label in features, fitted run)`` for every classification workflow."""
    zoo_rows = zoo.load(spark, folder)
    absence_rows = absence.load(spark, folder)
    yield "stroke_tree", "tree", False, stroke.fit_stroke_tree(stroke.load(spark, folder))
    yield "diabetes_forest", "forest", False, diabetes.fit_diabetes_forest(diabetes.load(spark, folder))
    yield "breast_cancer_forest", "forest", False, tumor.fit_breast_cancer_forest(tumor.load(spark, folder))
    yield "zoo_tree", "tree", False, zoo.fit_zoo(zoo_rows, "tree")
    yield "zoo_forest", "forest", False, zoo.fit_zoo(zoo_rows, "forest")
    for kind in ("tree", "forest", "bayes"):
        yield (f"absenteeism_{kind}", kind, True,
               absence.fit_height_workflow(absence_rows, kind, allow_label_leak=True))


def model_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per classification workflow: held-out accuracy against the majority-class share."""
    rows = [summary_row(run, name, kind, leak) for name, kind, leak, run in fitted_workflows(spark, folder)]
    return reduce(DataFrame.unionByName, rows)


def model_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out confusion counts of every classification workflow: label against prediction."""
    rows = [confusion_rows(run, name, kind, leak) for name, kind, leak, run in fitted_workflows(spark, folder)]
    return reduce(DataFrame.unionByName, rows)
