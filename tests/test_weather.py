from __future__ import annotations

import pytest

from sparkmill.operators import weather
from tests.helpers import line_table, plan_text


def weather_line(station: str, date: str, tmax: str, tmin: str) -> str:
    """A fixed-width daily line with the maximum at [38,45) and the minimum at [46,53)."""
    head = f"{station:<5} {date:<8}"
    return f"{head:<38}{tmax:>7} {tmin:>7}"


FIXTURE = [weather_line("00001", "20240101", "41.0", "9.9"),
           weather_line("00001", "20240102", "40.0", "10.0"),
           weather_line("00002", "20240101", "42.5", "20.0")]


def test_hot_cold_fixture(spark):
    recs = weather.weather_records(line_table(spark, FIXTURE))
    got = sorted(tuple(r) for r in weather.hot_cold_days(recs).collect())
    assert got == sorted([("Hot Day", "20240101", 41.0), ("Hot Day", "20240101", 42.5),
                          ("Cold Day", "20240101", 9.9)])
    deduped = sorted(tuple(r) for r in weather.hot_cold_days(recs, dedupe=True).collect())
    assert deduped == sorted([("Hot Day", "20240101", 42.5), ("Cold Day", "20240101", 9.9)])


def test_sentinel_loses_its_sign(spark):
    recs = weather.weather_records(line_table(spark, [weather_line("00003", "20240105", "-9999.0", "5.0")]))
    row = recs.first()
    assert row.max_temp == 9999.0
    assert {r.kind for r in weather.hot_cold_days(recs).collect()} == {"Hot Day", "Cold Day"}


def test_hot_cold_has_no_exchange(spark):
    recs = weather.weather_records(line_table(spark, FIXTURE))
    assert "Exchange" not in plan_text(weather.hot_cold_days(recs))


def test_short_line_fails(spark):
    with pytest.raises(Exception, match="shorter than"):
        weather.weather_records(line_table(spark, ["00001 20240101"])).collect()


def test_yearly_maximum_floor(spark):
    lines = [weather_line("1", "19900101", "12.0", "0"), weather_line("1", "19900102", "31.9", "0"),
             weather_line("1", "19910101", "-4.0", "0"), weather_line("1", "19910102", "-9.5", "0"),
             weather_line("1", "19910103", "-9999.0", "0")]
    pairs = weather.year_temperature_pairs(line_table(spark, lines))
    assert sorted(tuple(r) for r in weather.max_temperature(pairs).collect()) == [("1990", 31), ("1991", 0)]
    assert sorted(tuple(r) for r in weather.max_temperature(pairs, floor=None).collect()) == \
        [("1990", 31), ("1991", -4)]
