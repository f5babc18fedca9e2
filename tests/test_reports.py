"""Rules between tracks, screening gains, anonymous release, full confusion grids and SQL over named records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import baskets, calls, metrics, patients, profile, weather
from sparkmill.plans import absence, stroke
from tests.helpers import line_table


def test_track_rules_equal_all_subsets(spark):
    draw = random.Random(5)
    sets = {u: {t for t in range(7) if draw.random() < (0.9 - 0.1 * t if u % 2 else 0.4)} | {100 + u} for u in range(150)}
    plays = spark.createDataFrame([(u, t) for u, tracks in sets.items() for t in tracks for _ in range(2)], "user_id bigint, track_id bigint")
    want = {}
    for size in range(2, 8):
        for tracks in combinations(range(7), size):
            both = sum(set(tracks) <= s for s in sets.values())
            for then in tracks:
                rest = set(tracks) - {then}
                confidence = both / max(1, sum(rest <= s for s in sets.values()))
                if both >= 10 and both / 150 >= 0.1 and confidence >= 0.5:
                    want[tuple(sorted(rest)), then] = (both, both / 150, confidence, confidence / (sum(then in s for s in sets.values()) / 150))
    found = {(tuple(r.if_tracks), r.then_track): (r.users, r.support, r.confidence, r.lift) for r in baskets.track_rules(plays, 0.1).collect()}
    assert found.keys() == want.keys() and len(want) > 50
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert baskets.track_rules(plays.limit(0)).count() == 0


def test_screening_gains_count_the_riskiest_first(spark):
    draw = random.Random(6)
    rows = [(i, int(draw.random() < 0.2), draw.randrange(20) / 20) for i in range(733)]
    rows += rows[:5]
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    found = metrics.screening_gains(spark.createDataFrame(rows, "id bigint, stroke int, risk double").repartition(7)).orderBy("percent").collect()
    assert [r.percent for r in found] == list(range(1, 101))
    for r in found:
        examined = -(-len(rows) * r.percent // 100)
        strokes = sum(x[1] for x in order[:examined])
        assert (r.examined, r.found) == (examined, strokes) and r.found_share == pytest.approx(strokes / sum(x[1] for x in rows))
    assert metrics.screening_gains(spark.createDataFrame([], "id bigint, stroke int, risk double")).count() == 0


def test_stroke_screening_finds_half_of_the_strokes_early(spark, mid_dir):
    gains = {r.percent: r for r in stroke.stroke_screening_gains(spark, mid_dir).collect()}
    assert gains[100].found_share == 1 and gains[20].found_share >= 0.5


def test_released_combinations_fit_enough_patients(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice(["F", "M", None]), draw.choice([None, 1950 + draw.randrange(40)]), draw.choice([None, 50 + draw.randrange(60)]), f"d{i}") for i in range(600)]
    rows += [(9000 + i, "U", 1700 + 200 * i, 10, "rare") for i in range(3)] + [(1, "U", 1500, 10, "one patient") for _ in range(20)]
    table = spark.createDataFrame(rows, "patient_id bigint, gender string, birth int, weight int, disease string").withColumn(
        "birth_date", F.make_date("birth", F.lit(1), F.lit(1)))
    left, want = rows, []
    for width in (5, 10, 20, 40, 80, 160):
        groups: dict[tuple, list] = {}
        for r in left:
            groups.setdefault((r[1], *(None if x is None else x // width * width for x in r[2:4])), []).append(r)
        left = []
        for (gender, birth, weight), members in groups.items():
            if len({r[0] for r in members}) < 10:
                left += members
            else:
                want += [(gender, birth, None if birth is None else birth + width - 1, weight, None if weight is None else weight + width - 1, r[4]) for r in members]
    found = [tuple(r) for r in patients.anonymous_release(table).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and left


def test_confusion_grid_fails_above_its_limit(spark, mid_dir):
    rows = spark.createDataFrame([(1, 2), (1, 2), (3, 1)], "a int, b int")
    assert sorted(map(tuple, metrics.confusion_grid(rows, "a", "b").collect())) == sorted(
        (a, b, {(1, 2): 2, (3, 1): 1}.get((a, b), 0)) for a in (1, 2, 3) for b in (1, 2, 3))
    assert metrics.confusion_grid(rows.limit(0), "a", "b").count() == 0
    with pytest.raises(ValueError, match="more than 5 classes"):
        absence.absence_confusion_grid(spark, mid_dir, max_classes=5)


def test_sql_over_named_records(spark):
    some, other = spark.range(5).withColumnRenamed("id", "a"), spark.range(3, 9).withColumnRenamed("id", "a")
    assert [r.a for r in profile.query_records({"some": some, "other": other}, "select a from some join other using (a) order by a").collect()] == [3, 4]
    assert not spark.catalog.tableExists("some")
    with pytest.raises(Exception, match="(?i)not.found|cannot be found"):
        profile.query_records({"some": some}, "select * from others")


def test_overlaps_of_long_and_repeated_calls(spark):
    lines = ["a|x|2026-03-01 23:00:00|2026-03-03 01:00:00|1", "a|y|2026-03-02 10:00:00|2026-03-02 10:05:00|0", "a|z|2026-03-02 10:05:00|2026-03-02 10:06:00|0",
             "b|z|2026-03-02 10:05:00|2026-03-02 10:06:00|0", "a|q|2026-03-03 01:00:00|2026-03-03 01:00:01|0", "a|q|bad|2026-03-03 01:00:01|0"]
    table = line_table(spark, lines).withColumn("call", F.col("value"))
    found = {r.call: r.others for r in calls.overlapping_calls(calls.call_records(table, keep=("call",))).collect()}
    assert found == {lines[0]: 2, lines[1]: 1, lines[2]: 1}


def test_overlaps_match_all_pairs_and_take_one_join(spark):
    # Made-up calls of one busy number and some others, many of them at the same second or over an hour's or a day's end.
    draw, lines = random.Random(4), []
    for k in range(400):
        start = datetime(1969, 12, 31, 22) + timedelta(seconds=60 * draw.randrange(400))
        end = start + timedelta(seconds=60 * draw.choice([-1, 0, 1, 1, 2, 5, 70, 1500]))
        lines.append(f"{draw.choice(['a', 'a', 'b', '', str(k)])}|{k}|{start}|{end}|0")
    table = line_table(spark, lines).withColumn("call", F.col("value"))
    fields = [(line, *line.split("|")) for line in lines]
    placed = [(line, phone, start, end) for line, phone, _, start, end, _ in fields if start < end]
    want = {a[0]: sum(a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for b in placed) - 1 for a in placed}
    found = calls.overlapping_calls(calls.call_records(table, keep=("call",)))
    assert {r.call: r.others for r in found.collect()} == {line: n for line, n in want.items() if n}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and calls.overlapping_calls(calls.call_records(table.limit(0), keep=("call",))).count() == 0


def test_gaps_are_filled_between_readings_only(spark):
    def line(day: int, high: float) -> str:
        return f"00001 202603{day:02d}{'':24}{high:>7} {1.0:>7}"
    rows = weather.filled_readings(line_table(spark, [line(1, -9999.0), line(2, 10.0), line(3, -9999.0), line(6, 30.0), line(7, -9999.0)]))
    assert [(r.date.day, r.max_temp, r.max_filled) for r in rows.orderBy("date").collect()] == [
        (1, None, False), (2, 10.0, False), (3, 15.0, True), (6, 30.0, False), (7, None, False)]
