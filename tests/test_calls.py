from __future__ import annotations

import datetime as dt

import pytest

from sparkmill.operators import calls
from sparkmill.plans import calls as call_jobs
from tests.helpers import line_table

FIXTURE = [
    "100|900|2024-01-01 23:45:00|2024-01-02 00:15:00|1",
    "100|901|2024-01-02 10:00:00|2024-01-02 10:30:59|1",
    "200|900|2024-01-02 10:00:00|2024-01-02 10:29:59|1",
    "200|900|2024-01-02 11:00:00|2024-01-02 11:30:59|1",
    "300|900|2024-01-02 10:00:00|2024-01-02 12:00:00|0",
]


def test_heavy_callers_fixture(spark):
    recs = calls.call_records(line_table(spark, FIXTURE))
    assert [tuple(r) for r in calls.heavy_std_callers(recs).collect()] == [("100", 60)]
    per = {r.phone: r.minutes for r in calls.std_minutes_per_caller(recs).collect()}
    assert per == {"100": 60, "200": 59}


def test_threshold_applies_to_full_total_whatever_the_partitioning(spark):
    recs = calls.call_records(line_table(spark, FIXTURE).repartition(5))
    assert [tuple(r) for r in calls.heavy_std_callers(recs).collect()] == [("100", 60)]


def test_time_parsing_rules(spark):
    lines = line_table(spark, [
        "1|2|2026-3-7 9:05:00|2026-3-7 9:07:01|1",      # unpadded fields are accepted
        "1|2|2026-02-30 10:00:00|2026-03-01 10:00:00|1",  # no such day
        "1|2|2026-03-01 25:00:00|2026-03-01 10:00:00|1",  # no such hour
        "1|2|2026/03/01 10:00:00|2026-03-01 10:00:00|1",  # other separators
        "1|2||2026-03-01 10:00:00|1",                      # empty
        "1|2|2026-03-01|2026-03-01 00:01:59|1",            # bare date is midnight
        "1|2|2026-03-01 00:01:01|2026-03-01 00:00:00|1",   # negative: -61 s is -1
        "1|2|2026-03-01T00:00:00|2026-03-01 00:10:00|1",   # 'T' is not the separator
    ])
    rows = calls.call_records(lines).orderBy("line_no").collect()
    assert rows[0].start_time == dt.datetime(2026, 3, 7, 9, 5) and rows[0].minutes == 2
    assert [r.start_time for r in rows[1:5]] == [None] * 4 and [r.minutes for r in rows[1:5]] == [None] * 4
    assert rows[5].minutes == 1 and rows[6].minutes == -1 and rows[7].start_time is None


def test_flag_is_compared_as_text(spark):
    lines = line_table(spark, ["1|2|2026-03-01 00:00:00|2026-03-01 02:00:00|01",
                               "1|2|2026-03-01 00:00:00|2026-03-01 02:00:00| 1"])
    assert calls.std_minutes_per_caller(calls.call_records(lines)).count() == 0


def test_short_line_fails(spark):
    with pytest.raises(Exception, match="fewer than five fields"):
        calls.call_records(line_table(spark, ["1|2|2026-03-01 00:00:00"])).collect()


def test_all_invalid_times_give_null_total(spark):
    lines = line_table(spark, ["7|2|bad|2026-03-01 00:00:00|1"])
    assert [tuple(r) for r in calls.std_minutes_per_caller(calls.call_records(lines)).collect()] == [("7", None)]


def test_heavy_is_the_60_minute_cut_of_all_totals(spark, mid_dir):
    all_ = call_jobs.std_minutes_per_caller(spark, mid_dir).where("minutes >= 60")
    heavy = call_jobs.heavy_std_callers(spark, mid_dir)
    assert all_.exceptAll(heavy).count() == 0 and heavy.exceptAll(all_).count() == 0


def test_quantiles_within_rank_error(spark, mid_dir):
    recs = call_jobs.call_records(spark, mid_dir)
    values = sorted(r.minutes for r in recs.where("std_flag = '1' and minutes is not null").collect())
    q = call_jobs.call_minutes_quantiles_approx(spark, mid_dir).first()
    n = len(values)
    for p, v in [(0.5, q.p50), (0.9, q.p90), (0.99, q.p99)]:
        assert sum(x <= v for x in values) >= (p - 0.01) * n
        assert sum(x < v for x in values) <= (p + 0.01) * n


def test_write_refuses_existing_output(spark, scratch_dir, small_dir):
    out = f"{scratch_dir}/heavy"
    call_jobs.write_heavy_std_callers(spark, small_dir, out)
    with pytest.raises(Exception):
        call_jobs.write_heavy_std_callers(spark, small_dir, out)


def test_minutes_by_arrival_day(spark):
    # Made-up deliveries: one on time, one with a record from the day before, one file without a day,
    # and a record whose times do not parse.
    day1 = line_table(spark, ["100|900|2024-01-01 10:00:00|2024-01-01 10:30:00|1",
                              "200|900|2024-01-01 09:00:00|2024-01-01 09:05:59|1"], "cdr-2024-01-01-000.txt")
    day2 = line_table(spark, ["100|900|2024-01-01 23:00:00|2024-01-01 23:20:00|1",
                              "100|901|2024-01-02 08:00:00|2024-01-02 08:10:00|1",
                              "100|901|2024-01-02 08:00:00|2024-01-02 09:00:00|0",
                              "200|900|2024-02-30 08:00:00|2024-02-30 08:10:00|1"], "cdr-2024-01-02-000.txt")
    other = line_table(spark, ["300|900|2024-01-02 08:00:00|2024-01-02 08:01:00|1"], "extra.txt")
    recs = calls.call_records(day1.unionByName(day2).unionByName(other))
    got = {(r.phone, r.arrival_day): (r.calls, r.minutes, r.late_calls, r.late_minutes)
           for r in calls.std_minutes_by_arrival_day(recs).collect()}
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got == {("100", d1): (1, 30, 0, 0), ("200", d1): (1, 5, 0, 0), ("100", d2): (2, 30, 1, 20),
                   ("200", d2): (1, None, 0, 0), ("300", None): (1, 1, 0, 0)}
    totals = {r.phone: r.minutes for r in calls.std_minutes_per_caller(recs).collect()}
    by_day = {}
    for (phone, _), (_, minutes, _, _) in got.items():
        if minutes is not None:
            by_day[phone] = by_day.get(phone, 0) + minutes
    assert by_day == totals
