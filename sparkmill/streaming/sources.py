"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType

from sparkmill.sources.lines import LINE_SCHEMA


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of line-table rows; see ``table_stream``."""
    return table_stream(spark, landing, LINE_SCHEMA, max_files_per_trigger)


def table_stream(spark: SparkSession, landing: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files arriving anywhere one level below ``landing`` (for example one
    sub-folder per delivery). Files are picked up once each, oldest first, however late they arrive."""
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{landing.rstrip('/')}/*")
