"""Absenteeism workflows over ``absence_records``.

These workflows predict an employee's height from features that include the height itself, so their
accuracy measures nothing; they run only behind explicit consent (``allow_label_leak``). The absence
report compares body mass index with absence reason by default; the confusion and precision/recall
operators take any two columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import features as fx
from sparkmill.operators import metrics, models, profile
from sparkmill.sources.delimited import read_csv
from sparkmill.sources.lines import read_table

TABLE = "absence_records"
ALIASES = {"MOA": "month_of_absence", "label": "height", "ROA": "reason_for_absence",
           "distance": "distance_from_residence_to_work", "BMI": "body_mass_index"}
WORKFLOW_FEATURES = {
    "tree": ("height", "distance_from_residence_to_work"),
    "forest": ("height", "distance_from_residence_to_work"),
    "bayes": ("height", "month_of_absence"),
}


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def aliased(df: DataFrame) -> DataFrame:
    return profile.project_columns(df, ALIASES, keep=["id", *ALIASES])


def absence_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return aliased(load(spark, folder))


def absence_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows, in stored order."""
    df = read_table(spark, folder, TABLE)
    return profile.preview(aliased(df), ["MOA", "label", "ROA", "distance", "BMI"], n)


def absence_confusion_matrix(spark: SparkSession, folder: str, actual: str = "body_mass_index",
                             predicted: str = "reason_for_absence") -> DataFrame:
    return metrics.confusion_matrix(load(spark, folder), actual, predicted)


def absence_confusion_grid(spark: SparkSession, folder: str, actual: str = "body_mass_index",
                           predicted: str = "reason_for_absence", max_classes: int = 1000) -> DataFrame:
    """The full square confusion matrix, zeros included."""
    return metrics.confusion_grid(load(spark, folder), actual, predicted, max_classes)


def absence_micro_precision_recall(spark: SparkSession, folder: str, actual: str = "body_mass_index",
                                   predicted: str = "reason_for_absence") -> DataFrame:
    return metrics.micro_precision_recall(load(spark, folder), actual, predicted)


def fit_height_workflow(df: DataFrame, kind: str, allow_label_leak: bool = False, seed: int = 1,
                        train_percent: int = 70, num_trees: int = 10) -> models.ModelRun:
    """Label: height indexed by falling frequency on the training side; features per ``kind``; slots with
    at most four values are categorical; 70/30 split by row content."""
    if not allow_label_leak:
        raise ValueError("these workflows use the label as a feature; pass allow_label_leak=True to run them")
    train, test = fx.keyed_split(df, df.columns, seed, train_percent)
    label_stage = StringIndexer(inputCol="height", outputCol="indexed_label", stringOrderType="frequencyDesc",
                                handleInvalid="keep")
    stages = [label_stage, fx.assembler(WORKFLOW_FEATURES[kind]), fx.vector_indexer()]
    if kind == "tree":
        stages.append(models.decision_tree("indexed_features", "indexed_label", seed=seed))
    elif kind == "forest":
        stages.append(models.random_forest("indexed_features", "indexed_label", num_trees=num_trees, seed=seed))
    elif kind == "bayes":
        stages.append(models.naive_bayes("indexed_features", "indexed_label"))
    else:
        raise ValueError(f"unknown workflow {kind}")
    model = models.fit_pipeline(train, stages)
    return models.ModelRun(model, model.transform(test), label="indexed_label")


def height_predictions(df: DataFrame, kind: str) -> DataFrame:
    run = fit_height_workflow(df, kind, allow_label_leak=True)
    return run.predictions.select(F.col("id").cast("long"), F.col("height").cast("int"), "indexed_label", "prediction")


def _height_predictions(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return height_predictions(load(spark, folder), kind)


def height_tree_from_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """The tree workflow on a user's own CSV files; ``columns`` maps this module's column names to their headers."""
    return height_predictions(read_csv(spark, path, columns=columns), "tree")


def absenteeism_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _height_predictions(spark, folder, "tree")


def absenteeism_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _height_predictions(spark, folder, "forest")


def absenteeism_bayes(spark: SparkSession, folder: str) -> DataFrame:
    return _height_predictions(spark, folder, "bayes")


ABSENCE_ALIASES_SQL = """
select id, month_of_absence MOA, height label, reason_for_absence ROA, distance_from_residence_to_work distance,
       body_mass_index BMI from absence_records"""
ABSENCE_CONFUSION_MATRIX_SQL = """
select body_mass_index actual, reason_for_absence predicted, count(*) n from absence_records group by 1, 2"""
ABSENCE_MICRO_PRECISION_RECALL_SQL = """
select avg(case when body_mass_index = reason_for_absence then 1.0 else 0.0 end) "precision",
       avg(case when body_mass_index = reason_for_absence then 1.0 else 0.0 end) recall,
       avg(case when body_mass_index = reason_for_absence then 1.0 else 0.0 end) accuracy
from absence_records"""
ABSENCE_CONFUSION_GRID_SQL = """
with m as (select body_mass_index actual, reason_for_absence predicted, count(*) n from absence_records group by 1, 2),
k as (select actual c from m union select predicted from m)
select a.c actual, p.c predicted, coalesce(m.n, 0) n
from k a cross join k p left join m on m.actual is not distinct from a.c and m.predicted is not distinct from p.c"""
