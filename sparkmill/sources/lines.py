"""Reading tables and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file string, line_no int, value string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet line table with columns ``file``, ``line_no`` and ``value``."""
    return spark.read.parquet(path).select("file", "line_no", "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as a line table: one row per line, ``file`` the file's base name.

    Spark's text reader does not number lines, so ``line_no`` is null here; use Parquet line tables when
    line positions matter.
    """
    df = spark.read.text(path)
    return df.select(
        F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value"),
    )
