"""Running aggregates published as a table.

``start_running_aggregate`` runs a streaming ``groupBy().agg()`` in update mode. Each micro-batch carries
only the keys whose totals changed; ``foreachBatch`` writes them to ``<table>/after=<s>/batch_id=<n>``, ``s``
being the last batch of the latest snapshot, and replaces that folder if the batch is replayed after a failure.
``read_running_table`` returns, per key, the values from the highest batch id, which are the current totals.

Without care every read would re-aggregate every batch ever written. ``compact_running_table`` therefore
writes the current totals as a snapshot, ``<table>-snapshots/data/upto=<n>``, and only then records ``n``
in ``<table>-snapshots/done``; a read lists and takes only the latest recorded snapshot and the folder of the
batches after it, so its cost follows the number of keys and recent batches, not the age of the job. A snapshot cut short by a
crash is never recorded and never read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

BATCH_FOLDER = re.compile(r"/batch_id=(\d+)/")


def _batches(table: str, upto: int | None) -> str:
    """The folder of the batches written after the snapshot of batch ``upto``."""
    return f"{table.rstrip('/')}/after={-1 if upto is None else upto}"


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def start_running_aggregate(stream: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column], table: str,
                            checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start keeping ``aggs`` per ``keys`` current in ``table``; progress and state go to ``checkpoint``.

    With ``available_now`` the query processes every file present and stops (a scheduled incremental run);
    otherwise it keeps running and picks files up as they arrive. A new table starts with an empty batch -1, so
    that it can be read before the first file arrives.
    """
    totals = stream.groupBy(*keys).agg(*aggs)
    spark = stream.sparkSession
    upto = latest_snapshot(spark, table)
    folder = _batches(table, upto)
    if upto is None and _read(spark, folder) is None:
        spark.createDataFrame([], totals.schema).write.mode("overwrite").parquet(f"{folder}/batch_id=-1")
    writer = (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(folder))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}-snapshots"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The highest batch id covered by a completed snapshot, or None."""
    done = _read(spark, f"{_snapshots(table)}/done")
    return None if done is None else done.agg(F.max("upto")).first()[0]


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches written since the latest snapshot, from the file listing (no data is read)."""
    log = _read(spark, _batches(table, latest_snapshot(spark, table)))
    if log is None:
        return []
    return sorted({int(m.group(1)) for f in log.inputFiles() if (m := BATCH_FOLDER.search(f))})


def read_running_table(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current totals: per key, the values of the latest batch, over the latest snapshot and the batches
    written after it."""
    upto = latest_snapshot(spark, table)
    if upto is None:
        log = spark.read.parquet(_batches(table, upto))
    else:
        log = (spark.read.parquet(f"{_snapshots(table)}/data/upto={upto}")
               .select(*keys, *values, F.lit(upto).alias("batch_id")))
        newer = _read(spark, _batches(table, upto))
        if newer is not None:  # a batch that the snapshot holds may have been replayed
            log = log.unionByName(newer.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id"))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_running_table(spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str],
                          every: int = 1) -> bool:
    """Snapshot the current totals when at least ``every`` batches were written since the last snapshot.
    Run it while the streaming query is stopped (for example after an available-now run). Returns whether
    a snapshot was written."""
    ids = batch_ids(spark, table)
    upto = latest_snapshot(spark, table)
    newer = [i for i in ids if upto is None or i > upto]
    if not newer or len(newer) < every:
        return False
    top = max(newer)
    current = read_running_table(spark, table, keys, values)
    current.write.mode("overwrite").parquet(f"{_snapshots(table)}/data/upto={top}")
    spark.createDataFrame([(top,)], "upto bigint").write.mode("append").parquet(f"{_snapshots(table)}/done")
    return True


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
