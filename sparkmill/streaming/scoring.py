"""Scoring of rows as their files arrive, with a model that was fitted before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from sparkmill.streaming.running import run_until_caught_up
from sparkmill.streaming.sources import table_stream


def run_scoring(spark: SparkSession, landing: str, work: str, schema: StructType | str,
                score: Callable[[DataFrame], DataFrame], files_per_batch: int | None = 1000) -> DataFrame:
    """Score the files that arrived in ``landing`` since the last run and append the rows to ``<work>/table``.

    Progress is kept in ``<work>/checkpoint``, and the file sink commits each batch in its own log; so a run that
    was stopped goes on where it was, and every row is scored exactly once. A row that ``score`` fails on stops the
    run with its error. Returns all rows scored so far.
    """
    table, checkpoint = f"{work.rstrip('/')}/table", f"{work.rstrip('/')}/checkpoint"
    scored = score(table_stream(spark, landing, schema, files_per_batch))
    run_until_caught_up(scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start(table))
    try:
        return spark.read.parquet(table)
    except AnalysisException:  # no file has arrived yet
        return spark.createDataFrame([], scored.schema)
