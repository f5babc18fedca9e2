"""Evaluating predictions: accuracy, confusion counts and micro-averaged precision and recall.

All are aggregations over the scored rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkmill.operators.features import number_by_sort
from sparkmill.session import ensure_checkpoint_folder


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label, and 1 minus it."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return (df.agg(F.avg(hit).alias("accuracy"))
            .withColumn("error", 1.0 - F.col("accuracy")))


def majority_share(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: the share of the most frequent label (the accuracy of always guessing it)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.max("n") / F.sum("n")).alias("majority_share"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return (df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_grid(df: DataFrame, actual: str, predicted: str, max_classes: int = 1000) -> DataFrame:
    """``confusion_matrix`` with a zero for every pair of classes that never occurs. A class is any value of either
    column; more than ``max_classes`` of them are an error, since the grid grows with their square."""
    matrix = confusion_matrix(df, actual, predicted)
    classes = matrix.select("actual").union(matrix.select("predicted")).distinct()
    found = [r[0] for r in classes.limit(max_classes + 1).collect()]
    if len(found) > max_classes:
        raise ValueError(f"more than {max_classes} classes in {actual} and {predicted}")
    kind = matrix.schema["actual"].dataType
    every = F.explode(F.array(*[F.lit(c).cast(kind) for c in found]).cast(ArrayType(kind)))
    zeros = classes.withColumn("predicted", every).withColumn("n", F.lit(0).cast("bigint"))
    return matrix.unionByName(zeros).groupBy("actual", "predicted").agg(F.sum("n").alias("n"))


def screening_gains(scored: DataFrame) -> DataFrame:
    """For each ``percent`` from 1 to 100 of the rows (id, stroke, risk) at highest risk: how many were ``examined``,
    how many strokes were ``found`` among them, and their share of all strokes (null when there are none).

    Rows are placed by falling risk, ties by id, with a sort by ranges, and counted by the first percent that
    includes them, so only a hundred rows meet in one task. No rows give no percents.
    """
    spark = scored.sparkSession
    ensure_checkpoint_folder(spark)
    order = scored.select(F.lit("risk").alias("column_name"), F.struct("id", "stroke").alias("value"), F.col("risk").alias("n"))
    placed = number_by_sort(order).select(F.col("idx").cast("bigint").alias("place"), "value.stroke")
    total = placed.count()
    if not total:
        return spark.createDataFrame([], "percent int, examined bigint, found bigint, found_share double")
    first = placed.groupBy(F.expr(f"cast(100 * place div {total} + 1 as int)").alias("percent")).agg(F.sum("stroke").alias("new"))
    percents = spark.range(1, 101).select(F.col("id").cast("int").alias("percent")).join(first, "percent", "left")
    found = F.coalesce(F.sum("new").over(Window.orderBy("percent")), F.lit(0)).cast("bigint")
    rows = percents.select("percent", F.expr(f"(percent * {total}L + 99) div 100").alias("examined"), found.alias("found"))
    return rows.withColumn("found_share", F.try_divide("found", F.max("found").over(Window.partitionBy())))


def micro_precision_recall(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: micro precision TP/(TP+FP), micro recall TP/(TP+FN) and accuracy TP/N.

    With one label per row every mismatch is one false positive (for the predicted class) and one false
    negative (for the actual class), so all three are equal.
    """
    tp = F.count_if(F.col(actual) == F.col(predicted))
    miss = F.count_if(F.col(actual) != F.col(predicted))
    n = F.count(F.lit(1))
    return df.agg((tp / (tp + miss)).alias("precision"), (tp / (tp + miss)).alias("recall"),
                  (tp / n).alias("accuracy"))


def holdout_summary(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows``, ``accuracy``, ``error`` and ``majority_share`` (the accuracy of always
    guessing the most frequent label), from one aggregation grouped by label: only one row per label
    and task is shuffled."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("long")
    per_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    total = F.sum("n")
    return per_label.agg(total.alias("test_rows"), (F.sum("hits") / total).alias("accuracy"),
                         (1.0 - F.sum("hits") / total).alias("error"), (F.max("n") / total).alias("majority_share"))
