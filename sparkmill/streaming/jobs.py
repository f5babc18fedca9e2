"""Incremental versions of the batch jobs.

Each ``run_*`` function processes the files that have arrived in ``landing`` since its last run (its
progress and state live in ``<work>/checkpoint``), updates the running table in ``<work>/table`` and
returns it. Each ``*_table`` function reads the current table. Calling a ``run_*`` function again after a
stop or crash resumes from the checkpoint, so every file counts exactly once. After a run the running
table is snapshotted once ``compact_every`` batches have accumulated, which keeps reads of it bounded.
Each micro-batch takes at most ``files_per_batch`` new files, so a long backlog is worked through in
batches of bounded size rather than in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkmill.functions.fields import strict_integer
from sparkmill.operators import calls, patents, patients, plays, weather, words
from sparkmill.sources.lines import LINE_SCHEMA
from sparkmill.streaming.running import (compact_running_table, read_running_table, run_until_caught_up,
                                         start_running_aggregate)
from sparkmill.streaming.sources import line_stream


COMPACT_EVERY = 10
# Files per micro-batch: a backlog (or a first run over months of files) is taken in bounded batches.
FILES_PER_BATCH = 1000


def _paths(work: str) -> tuple[str, str]:
    work = work.rstrip("/")
    return f"{work}/table", f"{work}/checkpoint"


def _run(spark: SparkSession, query, table: str, keys, values, compact_every: int) -> None:
    run_until_caught_up(query)
    compact_running_table(spark, table, keys, values, every=compact_every)


# word counts ---------------------------------------------------------------------------------------------

def run_word_count(spark: SparkSession, landing: str, work: str, compact_every: int = COMPACT_EVERY,
                   files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    table, checkpoint = _paths(work)
    stream = words.words(line_stream(spark, landing, files_per_batch))
    _run(spark, start_running_aggregate(stream, ["word"], [F.count(F.lit(1)).alias("n")], table, checkpoint),
         table, ["word"], ["n"], compact_every)
    return word_count_table(spark, work)


def word_count_table(spark: SparkSession, work: str) -> DataFrame:
    return read_running_table(spark, _paths(work)[0], ["word"], ["n"])


# patent citation counts ----------------------------------------------------------------------------------

def run_patent_counts(spark: SparkSession, landing: str, work: str, compact_every: int = COMPACT_EVERY,
                      files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """A line with a dangling piece stops the query with an error; fix the file and run again."""
    table, checkpoint = _paths(work)
    stream = patents.patent_pairs(line_stream(spark, landing, files_per_batch))
    _run(spark, start_running_aggregate(stream, ["patent"], [F.count(F.lit(1)).alias("n")], table, checkpoint),
         table, ["patent"], ["n"], compact_every)
    return patent_counts_table(spark, work)


def patent_counts_table(spark: SparkSession, work: str) -> DataFrame:
    return read_running_table(spark, _paths(work)[0], ["patent"], ["n"])


# per-track play statistics ------------------------------------------------------------------------------

PAIR_VALUES = ("lines", "shares", "radio_plays", "completed_plays", "radio_skips")


def _play_pairs(lines: DataFrame) -> DataFrame:
    """Every line keyed by (track, user); invalid lines get null keys so that they are counted too."""
    parts = plays.play_fields(F.col("value"))
    df = lines.select(parts.alias("_f"))
    valid = F.size("_f") == 5
    f = F.col("_f")

    def number(i: int, name: str, dtype: str):
        return F.when(valid, strict_integer(F.get(f, i), name, dtype))

    return df.select(number(0, "user_id", "bigint").alias("user_id"),
                     number(1, "track_id", "bigint").alias("track_id"),
                     number(2, "shared", "int").alias("shared"),
                     number(3, "radio", "int").alias("radio"),
                     number(4, "skipped", "int").alias("skipped"),
                     valid.alias("valid"))


def run_track_stats(spark: SparkSession, landing: str, work: str, compact_every: int = COMPACT_EVERY,
                    files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Totals are kept per (track, user) pair, so the exact listener count of a track is the number of its
    pairs and no state row ever holds a whole track's users; invalid lines are counted under a null key."""
    table, checkpoint = _paths(work)
    stream = _play_pairs(line_stream(spark, landing, files_per_batch))
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.sum("shared").cast("bigint").alias("shares"),
        F.sum("radio").cast("bigint").alias("radio_plays"),
        F.sum(1 - F.col("skipped")).cast("bigint").alias("completed_plays"),
        F.count_if((F.col("radio") + F.col("skipped")) == 2).alias("radio_skips"),
    ]
    _run(spark, start_running_aggregate(stream, ["track_id", "user_id"], aggs, table, checkpoint),
         table, ["track_id", "user_id"], PAIR_VALUES, compact_every)
    return track_stats_table(spark, work)


def _pair_table(spark: SparkSession, work: str) -> DataFrame:
    return read_running_table(spark, _paths(work)[0], ["track_id", "user_id"], PAIR_VALUES)


def track_stats_table(spark: SparkSession, work: str) -> DataFrame:
    pairs = _pair_table(spark, work).where(F.col("track_id").isNotNull())
    return pairs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("shares").cast("bigint").alias("shares"),
        F.sum("radio_plays").cast("bigint").alias("radio_plays"),
        F.sum("completed_plays").cast("bigint").alias("completed_plays"),
        F.sum("radio_skips").cast("bigint").alias("radio_skips"))


def invalid_line_count_table(spark: SparkSession, work: str) -> DataFrame:
    """One row: total lines seen so far and how many were invalid."""
    pairs = _pair_table(spark, work)
    return pairs.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total"),
                     F.coalesce(F.sum(F.when(F.col("track_id").isNull(), F.col("lines"))), F.lit(0))
                     .cast("bigint").alias("invalid"))


# STD call minutes ---------------------------------------------------------------------------------------

def run_std_minutes(spark: SparkSession, landing: str, work: str, compact_every: int = COMPACT_EVERY,
                    files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Late records are simply counted when they arrive: totals are kept per caller, not per time window."""
    table, checkpoint = _paths(work)
    stream = calls.std_calls(calls.call_records(line_stream(spark, landing, files_per_batch)))
    aggs = [F.sum("minutes").cast("bigint").alias("minutes")]
    _run(spark, start_running_aggregate(stream, [F.col("from_phone").alias("phone")], aggs, table, checkpoint),
         table, ["phone"], ["minutes"], compact_every)
    return heavy_callers_table(spark, work)


def std_minutes_table(spark: SparkSession, work: str) -> DataFrame:
    return read_running_table(spark, _paths(work)[0], ["phone"], ["minutes"])


def heavy_callers_table(spark: SparkSession, work: str, min_minutes: int = 60) -> DataFrame:
    return std_minutes_table(spark, work).where(F.col("minutes") >= min_minutes)


# hot and cold days --------------------------------------------------------------------------------------

def run_hot_cold_days(spark: SparkSession, landing: str, work: str, compact_every: int = COMPACT_EVERY,
                      files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """No watermark: a line for any past date still updates that date's extreme."""
    table, checkpoint = _paths(work)
    stream = weather.hot_cold_days(weather.weather_records(line_stream(spark, landing, files_per_batch)))
    aggs = [F.max("temperature").alias("hottest"), F.min("temperature").alias("coldest")]
    _run(spark, start_running_aggregate(stream, ["kind", "date"], aggs, table, checkpoint),
         table, ["kind", "date"], ["hottest", "coldest"], compact_every)
    return hot_cold_days_table(spark, work)


def hot_cold_days_table(spark: SparkSession, work: str) -> DataFrame:
    t = read_running_table(spark, _paths(work)[0], ["kind", "date"], ["hottest", "coldest"])
    return t.select("kind", "date", F.when(F.col("kind") == weather.HOT, F.col("hottest"))
                    .otherwise(F.col("coldest")).alias("temperature"))


# patient redaction --------------------------------------------------------------------------------------

def run_patient_redaction(spark: SparkSession, landing: str, work: str,
                          files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Append redacted records to a Parquet folder. The file sink commits each batch in its own log, so a
    record is written exactly once however often the job stops and restarts."""
    out, checkpoint = _paths(work)
    redacted = patients.redact_patient_records(line_stream(spark, landing, files_per_batch))
    query = (redacted.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out))
    run_until_caught_up(query)
    return redacted_table(spark, work)


def redacted_table(spark: SparkSession, work: str) -> DataFrame:
    """The records written so far; none before the first file arrives."""
    try:
        return spark.read.parquet(_paths(work)[0])
    except AnalysisException:
        return patients.redact_patient_records(spark.createDataFrame([], LINE_SCHEMA))
