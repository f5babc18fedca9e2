"""Building small line tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, lines: list[str], file: str = "f-000.txt") -> DataFrame:
    rows = [(file, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, value string")


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
