"""Music-play statistics per track.

Play lines are ``user_id|track_id|shared|radio|skipped``. Trailing empty fields are dropped first, and only
lines with exactly five fields are valid; the others are counted and set aside. All five per-track metrics
come from one ``groupBy`` over one scan. Partial aggregation runs before the shuffle, so a track holding a
large share of all plays costs one small partial row per task, and the exact distinct-listener count is
planned as a two-level aggregate keyed by (track, user) first, which spreads a hot track over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.fields import INTEGER_PATTERN, fail_unless, integer_field, split_fields, strip_trailing
from sparkmill.functions.times import file_day

PLAY_FIELDS = ("user_id", "track_id", "shared", "radio", "skipped")
SEP = "|"

METRICS = {
    "listeners": lambda: F.count_distinct("user_id"),
    "shares": lambda: F.sum("shared").cast("bigint"),
    "radio_plays": lambda: F.sum("radio").cast("bigint"),
    "completed_plays": lambda: F.sum(1 - F.col("skipped")).cast("bigint"),
    "radio_skips": lambda: F.count_if((F.col("radio") + F.col("skipped")) == 2),
}
METRIC_NAMES = tuple(METRICS)


def play_fields(value: Column) -> Column:
    return split_fields(value, SEP, drop_trailing_empty=True)


def is_valid_play(value: Column, n_fields: int = 5) -> Column:
    """A play line is valid when exactly ``n_fields`` fields remain after trailing empty ones are dropped."""
    return F.size(play_fields(value)) == n_fields


# A valid line, once trailing separators are gone, is five base-10 integers joined by '|'.
PLAY_SHAPE = r"^([+-]?[0-9]+[|]){4}[+-]?[0-9]+\z"
FIELD_TYPES = (("user_id", "bigint"), ("track_id", "bigint"), ("shared", "int"), ("radio", "int"),
               ("skipped", "int"))


def typed_play_fields(value: Column) -> list[Column]:
    """The five typed fields of a valid play line. One pattern test covers all five fields; a line with
    five fields that are not all integers fails the job."""
    text = strip_trailing(value, SEP)
    parts = F.split(text, r"\|", -1)
    ok = text.rlike(PLAY_SHAPE)
    parsed = [F.get(parts, i).try_cast(dtype) for i, (_, dtype) in enumerate(FIELD_TYPES)]
    # Evaluated only when a line fails: the name of its first field that is not an integer of its type.
    first_bad = F.coalesce(*[F.when(~F.get(parts, i).rlike(INTEGER_PATTERN) | p.isNull(), F.lit(name))
                             for i, ((name, _), p) in enumerate(zip(FIELD_TYPES, parsed))])
    message = F.concat(F.lit("not an integer "), first_bad, F.lit(" in play line: '"), value, F.lit("'"))
    return [fail_unless(ok & p.isNotNull(), p, message).alias(name) for (name, _), p in zip(FIELD_TYPES, parsed)]


def is_readable_play(value: Column) -> Column:
    """Whether ``play_records`` keeps the line and does not fail on it."""
    parts = F.split(strip_trailing(value, SEP), r"\|", -1)
    typed = [integer_field(F.get(parts, i), dtype)[1] for i, (_, dtype) in enumerate(FIELD_TYPES)]
    return reduce(and_, typed, is_valid_play(value))


def play_records(lines: DataFrame, keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Typed plays from the valid lines; a valid line with a non-integer field fails the job."""
    return lines.where(is_valid_play(F.col("value"))).select(*keep, *typed_play_fields(F.col("value")))


def invalid_play_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not valid plays, unchanged, with their location (the quarantine)."""
    return lines.where(~is_valid_play(F.col("value")))


def invalid_record_count(lines: DataFrame) -> DataFrame:
    """One row: ``total`` lines read and how many were ``invalid``."""
    return lines.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(~is_valid_play(F.col("value"))).alias("invalid"))


def check_metrics(metrics: Sequence[str] | None) -> list[str]:
    chosen = list(METRIC_NAMES if metrics is None else metrics)
    if not chosen:
        raise ValueError("choose at least one metric")
    unknown = [m for m in chosen if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metric(s) {unknown}; known: {list(METRIC_NAMES)}")
    return chosen


def track_stats(plays: DataFrame, metrics: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per-track metrics chosen by name (default all five), computed in one aggregation; ``by`` adds
    grouping columns after the track (for example a day)."""
    chosen = check_metrics(metrics)
    return plays.groupBy("track_id", *by).agg(*[METRICS[m]().alias(m) for m in chosen])


def daily_track_stats(plays: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Per-track metrics per ``play_day``, the day in the name of the file that delivered the plays
    (null for a file name without a day). Listeners are distinct users of the track on that day."""
    return track_stats(plays.withColumn("play_day", file_day(F.col("file"))), metrics, ["play_day"])


def unique_listeners(plays: DataFrame) -> DataFrame:
    return track_stats(plays, ["listeners"])


def track_shares(plays: DataFrame) -> DataFrame:
    return track_stats(plays, ["shares"])


def radio_plays(plays: DataFrame) -> DataFrame:
    return track_stats(plays, ["radio_plays"])


def completed_plays(plays: DataFrame) -> DataFrame:
    return track_stats(plays, ["completed_plays"])


def radio_skips(plays: DataFrame) -> DataFrame:
    return track_stats(plays, ["radio_skips"])


def approx_unique_listeners(plays: DataFrame, log_registers: int = 12) -> DataFrame:
    """Distinct listeners per track estimated with HyperLogLog sketches.

    A sketch starts as a short list of hashes and grows to at most 2^``log_registers`` registers, so a track
    with few listeners costs few bytes and none more than about 4 KB. At 12 the relative standard deviation is
    below 2%. Only one sketch per track per task is shuffled, never the (track, user) pairs.
    """
    sketch = F.hll_sketch_agg("user_id", log_registers)
    return plays.groupBy("track_id").agg(F.hll_sketch_estimate(sketch).alias("listeners_estimate"))


def top_tracks(stats: DataFrame, metric: str = "listeners", k: int = 10) -> DataFrame:
    """The ``k`` tracks with the highest ``metric``, ties by ascending track id: a top-k report. Each task
    keeps only its own best ``k`` rows before they are merged, so no task sees all tracks."""
    return stats.orderBy(F.col(metric).desc(), F.col("track_id").asc()).limit(k)
