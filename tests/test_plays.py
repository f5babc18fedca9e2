from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import plays
from sparkmill.plans import plays as play_jobs
from tests.helpers import line_table, plan_text

FIXTURE = ["1|10|1|1|1", "1|10|0|1|0", "2|10|0|0|0", "3|20|0|0|1||", "4|20|0|1|", "junk"]


def test_fixture_metrics(spark):
    lines = line_table(spark, FIXTURE)
    got = {r.track_id: r.asDict() for r in plays.track_stats(plays.play_records(lines)).collect()}
    assert got[10] == dict(track_id=10, listeners=2, shares=1, radio_plays=2, completed_plays=2, radio_skips=1)
    assert got[20] == dict(track_id=20, listeners=1, shares=0, radio_plays=0, completed_plays=0, radio_skips=0)
    counts = plays.invalid_record_count(lines).first()
    assert (counts.total, counts.invalid) == (6, 2)


def test_trailing_separators_follow_java_split(spark):
    # "" has one empty field, "|||" none, "1|2|3|4|5|" five fields, "|1|2|3|4" five (leading empty kept)
    lines = line_table(spark, ["", "|||", "1|2|3|4|5|", "|1|2|3|4", "1|2||4|5"])
    valid = [r[0] for r in lines.select(plays.is_valid_play(F.col("value"))).collect()]
    assert valid == [False, False, True, True, True]


def test_bad_integer_in_valid_line_fails(spark):
    lines = line_table(spark, ["1|x|0|0|0"])
    with pytest.raises(Exception, match="not an integer track_id"):
        plays.play_records(lines).collect()


def test_unknown_metric_is_rejected(spark):
    lines = line_table(spark, FIXTURE)
    with pytest.raises(ValueError, match="unknown metric"):
        plays.track_stats(plays.play_records(lines), ["listeners", "likes"])
    with pytest.raises(ValueError):
        plays.track_stats(plays.play_records(lines), [])


def test_track_stats_equals_single_metric_jobs(spark, mid_dir):
    both = play_jobs.track_stats(spark, mid_dir)
    for name, job in [("listeners", play_jobs.track_unique_listeners), ("shares", play_jobs.track_shares),
                      ("radio_plays", play_jobs.track_radio_plays),
                      ("completed_plays", play_jobs.track_completed_plays),
                      ("radio_skips", play_jobs.track_radio_skips)]:
        single = job(spark, mid_dir)
        assert both.select("track_id", name).exceptAll(single).count() == 0
        assert single.exceptAll(both.select("track_id", name)).count() == 0


def test_track_stats_scans_once_and_never_leaves_the_jvm(spark, mid_dir):
    plan = plan_text(play_jobs.track_stats(spark, mid_dir))
    assert plan.count("FileScan") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/play_lines.parquet")
    a = plays.track_stats(plays.play_records(lines))
    b = plays.track_stats(plays.play_records(lines.repartition(13, "value")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_count_matches_invalid_count(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/play_lines.parquet")
    invalid = plays.invalid_record_count(lines).first()
    assert plays.invalid_play_lines(lines).count() == invalid.invalid
    assert play_jobs.play_records(spark, mid_dir).count() == invalid.total - invalid.invalid


def test_approx_listeners_within_bound(spark, mid_dir):
    exact = play_jobs.track_unique_listeners(spark, mid_dir)
    approx = play_jobs.approx_unique_listeners(spark, mid_dir)
    joined = exact.join(approx, "track_id", "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.listeners_estimate - r.listeners) <= max(2, 0.10 * r.listeners)


def test_write_metric_in_numeric_order(spark, scratch_dir):
    lines = line_table(spark, ["1|9|0|0|0", "1|10|0|0|0", "2|10|1|0|0"])
    out = f"{scratch_dir}/shares"
    from sparkmill.sources.sinks import write_key_values
    write_key_values(plays.track_stats(plays.play_records(lines), ["shares"]), out, "track_id", "shares",
                     order_by=["track_id"])
    text = spark.read.text(out).collect()
    assert [r.value for r in text] == ["9\t0", "10\t1"]


def test_daily_track_stats(spark):
    # Made-up deliveries on two days, plus a file whose name carries no real day.
    day1 = line_table(spark, ["1|10|1|1|1", "2|10|0|0|0"], "plays-2026-03-01-000.txt")
    day2 = line_table(spark, ["1|10|0|1|0", "1|10|0|0|0", "junk"], "plays-2026-03-02-000.txt")
    bad = line_table(spark, ["3|20|0|1|1"], "plays-2026-02-30-000.txt")
    recs = plays.play_records(day1.unionByName(day2).unionByName(bad))
    got = {(r.track_id, str(r.play_day)): (r.listeners, r.shares, r.radio_plays, r.completed_plays, r.radio_skips)
           for r in plays.daily_track_stats(recs).collect()}
    assert got == {(10, "2026-03-01"): (2, 1, 1, 1, 1), (10, "2026-03-02"): (1, 0, 1, 2, 0),
                   (20, "None"): (1, 0, 1, 0, 1)}
    overall = {r.track_id: r.shares for r in plays.track_stats(recs, ["shares"]).collect()}
    assert overall == {10: 1, 20: 0}


def test_top_tracks_breaks_ties_by_track(spark):
    lines = line_table(spark, ["1|30|0|0|0", "2|30|0|0|0", "1|10|0|0|0", "2|10|0|0|0", "1|20|0|0|0",
                               "1|20|0|0|0", "3|40|0|0|0"])
    stats = plays.unique_listeners(plays.play_records(lines).repartition(3))
    got = [(r.track_id, r.listeners) for r in plays.top_tracks(stats, "listeners", 3).collect()]
    assert got == [(10, 2), (30, 2), (20, 1)]
