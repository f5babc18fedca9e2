"""The batch jobs on plain text: from a folder of text files to a folder of text lines.

``write_text_job(spark, "word_count", source, out)`` reads nothing but ``source``. Results are ``key<TAB>value`` lines
in key order; redacted patient records are nine comma-joined fields instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.fields import split_fields, strict_integer
from sparkmill.operators import calls, patents, patients, payroll, plays, weather, words
from sparkmill.sources.lines import read_text_lines
from sparkmill.sources.sinks import write_key_values, write_records


@dataclass
class TextJob:
    """What a job computes from lines, and how a row of it becomes a line of text."""

    result: Callable[[DataFrame], DataFrame]
    key: str | Column
    value: str
    mode: str = "overwrite"


def yearly_max_temperature(lines: DataFrame) -> DataFrame:
    """Highest temperature per year, floored at zero, from lines ``year temperature``."""
    pair = split_fields(F.col("value"), " ")
    return weather.max_temperature(lines.select(
        F.get(pair, 0).alias("year"), strict_integer(F.get(pair, 1), "temperature", "int").alias("temperature")))


TRACK_METRICS = {"track_unique_listeners": "listeners", "track_shares": "shares", "track_radio_plays": "radio_plays",
                 "track_completed_plays": "completed_plays", "track_radio_skips": "radio_skips"}


def track_metric(name: str) -> TextJob:
    return TextJob(lambda lines: plays.track_stats(plays.play_records(lines), [name]), "track_id", name)


def text_jobs() -> dict[str, TextJob]:
    return {
        "word_count": TextJob(words.word_count, "word", "n"),
        "word_length_histogram": TextJob(words.word_length_histogram, "word_length", "n"),
        "patent_citation_counts": TextJob(
            lambda lines: patents.citation_counts(patents.patent_pairs(lines)), "patent", "n"),
        "yearly_max_temperature": TextJob(yearly_max_temperature, "year", "max_temp"),
        "average_salary_overall": TextJob(
            lambda lines: payroll.average_salary(payroll.employee_pay(lines)), F.lit("Average Salary"), "avg_salary"),
        "hot_cold_days": TextJob(lambda lines: weather.hot_cold_days(weather.weather_records(lines)),
                                 F.concat_ws(" ", "kind", "date"), "temperature"),
        "heavy_std_callers": TextJob(lambda lines: calls.heavy_std_callers(calls.call_records(lines)),
                                     "phone", "minutes", mode="errorifexists"),
        **{job: track_metric(metric) for job, metric in TRACK_METRICS.items()},
    }


def write_text_job(spark: SparkSession, job: str, source: str, out: str) -> None:
    """Run ``job`` on the text files in ``source`` and write its lines to ``out``. An earlier ``out`` is replaced,
    except by heavy_std_callers, which fails on one."""
    lines = read_text_lines(spark, source)
    if job == "redact_patient_records":
        write_records(patients.redact_patient_records(lines), out, patients.PATIENT_FIELDS)
        return
    how = text_jobs()[job]
    write_key_values(how.result(lines), out, how.key, how.value, mode=how.mode)


def write_text_jobs(spark: SparkSession, source: str, outs: Mapping[str, str]) -> None:
    """Run several jobs on the text files in ``source``, each to its own folder in ``outs``, as ``write_text_job``
    does. The track metrics among them are summed and ordered together, in one reading of the plays; only listeners
    are counted apart, since that takes a row per track and listener, which the sums would widen."""
    metrics = {job: metric for job, metric in TRACK_METRICS.items() if job in outs and metric != "listeners"}
    for job, out in outs.items():
        if job not in metrics:
            write_text_job(spark, job, source, out)
    if metrics:
        records = plays.play_records(read_text_lines(spark, source))
        stats = plays.track_stats(records, list(metrics.values())).orderBy("track_id").persist()
        try:
            for job, metric in metrics.items():
                write_key_values(stats, outs[job], "track_id", metric)
        finally:
            stats.unpersist()
