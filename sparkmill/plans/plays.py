"""Music-play jobs over the ``play_lines`` table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmill.operators import baskets
from sparkmill.operators import plays as ops
from sparkmill.operators import recommendations
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_key_values

TABLE = "play_lines"


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    return ops.play_records(read_table(spark, folder, TABLE))


def track_stats(spark: SparkSession, folder: str, metrics: Sequence[str] | None = None) -> DataFrame:
    """Listeners, shares, radio plays, completed plays and radio skips per track, from one scan."""
    return ops.track_stats(load_plays(spark, folder), metrics)


def track_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unique_listeners(load_plays(spark, folder))


def track_shares(spark: SparkSession, folder: str) -> DataFrame:
    return ops.track_shares(load_plays(spark, folder))


def track_radio_plays(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radio_plays(load_plays(spark, folder))


def track_completed_plays(spark: SparkSession, folder: str) -> DataFrame:
    return ops.completed_plays(load_plays(spark, folder))


def track_radio_skips(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radio_skips(load_plays(spark, folder))


def play_lines_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five per-track metrics per play day (the day of the file that delivered the plays)."""
    return ops.daily_track_stats(load_plays(spark, folder))


def top_tracks_by_listeners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` tracks with the most distinct listeners (ties by track id), with their listener counts."""
    return ops.top_tracks(ops.unique_listeners(load_plays(spark, folder)), "listeners", k)


def invalid_play_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.invalid_record_count(read_table(spark, folder, TABLE))


def play_records(spark: SparkSession, folder: str) -> DataFrame:
    return load_plays(spark, folder)


def approx_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_unique_listeners(load_plays(spark, folder))


def track_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best tracks that each listener has not played, learned from four fifths of all (user, track) pairs.
    How many of the other pairs were recommended is logged, beside what a random choice would have hit."""
    learned, held_out = recommendations.split_pairs(load_plays(spark, folder))
    found = recommendations.recommend_tracks(learned, k)
    hits = recommendations.recommendation_hits(found, learned, held_out).first()
    logging.getLogger(__name__).info("%d of %d recommended pairs were held out; %.1f expected at random", hits.hits, hits.recommended, hits.expected_hits)
    return found


def tracks_played_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which tracks are played by the same listeners, to build playlists."""
    return baskets.track_rules(load_plays(spark, folder))


def write_metric(spark: SparkSession, folder: str, metric: str, out: str) -> None:
    """Write one metric as ``track_id<TAB>value`` lines in numeric track order, replacing ``out``."""
    df = track_stats(spark, folder, [metric])
    write_key_values(df, out, "track_id", metric, order_by=["track_id"], mode="overwrite")


def write_play_records(spark: SparkSession, folder: str, out: str, quarantine: str) -> None:
    """Write typed plays to ``out`` and the malformed lines, with file and line number, to ``quarantine``."""
    lines = read_table(spark, folder, TABLE)
    ops.play_records(lines).write.mode("overwrite").parquet(out)
    ops.invalid_play_lines(lines).write.mode("overwrite").parquet(quarantine)


_VALID_PLAYS = r"""
with f as (
  select file, line_no, value,
         string_split(regexp_replace(value, '[|]+$', ''), '|') as p
  from play_lines
), v as (
  select cast(p[1] as bigint) user_id, cast(p[2] as bigint) track_id,
         cast(p[3] as int) shared, cast(p[4] as int) radio, cast(p[5] as int) skipped,
         file, line_no
  from f where len(p) = 5 and value not similar to '[|]+'
)"""

TRACK_STATS_SQL = _VALID_PLAYS + """
select track_id, count(distinct user_id) listeners, sum(shared)::bigint shares,
       sum(radio)::bigint radio_plays, sum(1 - skipped)::bigint completed_plays,
       count(*) filter (where radio + skipped = 2) radio_skips
from v group by track_id"""

PLAY_LINES_BY_DAY_SQL = _VALID_PLAYS + """
select track_id, try_cast(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) as date) play_day,
       count(distinct user_id) listeners, sum(shared)::bigint shares,
       sum(radio)::bigint radio_plays, sum(1 - skipped)::bigint completed_plays,
       count(*) filter (where radio + skipped = 2) radio_skips
from v group by 1, 2"""

TOP_TRACKS_BY_LISTENERS_SQL = _VALID_PLAYS + """
select track_id, count(distinct user_id) listeners from v group by 1 order by listeners desc, track_id limit 10"""

TRACK_UNIQUE_LISTENERS_SQL = _VALID_PLAYS + " select track_id, count(distinct user_id) listeners from v group by 1"
TRACK_SHARES_SQL = _VALID_PLAYS + " select track_id, sum(shared)::bigint shares from v group by 1"
TRACK_RADIO_PLAYS_SQL = _VALID_PLAYS + " select track_id, sum(radio)::bigint radio_plays from v group by 1"
TRACK_COMPLETED_PLAYS_SQL = _VALID_PLAYS + \
    " select track_id, sum(1 - skipped)::bigint completed_plays from v group by 1"
TRACK_RADIO_SKIPS_SQL = _VALID_PLAYS + \
    " select track_id, count(*) filter (where radio + skipped = 2) radio_skips from v group by 1"
PLAY_RECORDS_SQL = _VALID_PLAYS + " select file, line_no, user_id, track_id, shared, radio, skipped from v"
INVALID_PLAY_LINE_COUNT_SQL = r"""
select count(*) total,
       count(*) filter (where value similar to '[|]*'
                        or len(string_split(regexp_replace(value, '[|]+$', ''), '|')) <> 5) invalid
from play_lines"""
