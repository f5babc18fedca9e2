"""Lines and sessions at the edge of what the readers accept."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmill.functions import fields, times
from sparkmill.operators import plays
from sparkmill.streaming import jobs


def test_call_minutes_ignore_the_sessions_zone(spark):
    rows = [("2026-03-08 02:30:00", "2026-03-08 03:10:00"), ("2026-03-08 01:50:00", "2026-03-08 02:10:00"),
            ("2026-03-08 00:01:01", "2026-03-08 00:00:00")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        calls = spark.createDataFrame(rows, "a string, b string")
        minutes = times.minutes_between(times.parse_timestamp(F.col("a")), times.parse_timestamp(F.col("b")))
        assert [r[0] for r in calls.select(minutes).collect()] == [40, 20, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text,value", [("12.5", 12.5), ("-.5", -0.5), (" 7 ", 7.0), ("1e3", 1000.0), ("NaN", None),
                                        ("Infinity", None), ("12.5f", None), ("3\n", None), ("", None)])
def test_only_numbers_are_numbers(spark, text, value):
    parsed, ok = fields.decimal_field(F.col("t"))
    assert tuple(spark.createDataFrame([(text,)], "t string").select(parsed, ok).first()) == (value, value is not None)


def test_a_carriage_return_is_no_end_of_line(spark):
    lines = spark.createDataFrame([("f", 1, "1|2|0|1|0|\r"), ("f", 2, "1|2|0|1|0")], "file string, line_no int, value string")
    assert [r[0] for r in lines.select(plays.is_valid_play(F.col("value"))).collect()] == [False, True]
    bad = spark.createDataFrame([("1|2|0|1|0\r",)], "value string").select(*plays.typed_play_fields(F.col("value")))
    with pytest.raises(PySparkException):
        bad.collect()


def test_files_that_arrive_late_are_read(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"

    def deliver(name: str, word: str, age_days: int) -> None:
        spark.createDataFrame([(name, 1, word)], "file string, line_no int, value string").coalesce(1).write.parquet(
            f"{landing}/{name}")
        then = time.time() - age_days * 86400
        for file in os.listdir(f"{landing}/{name}"):
            os.utime(f"{landing}/{name}/{file}", (then, then))

    deliver("first", "early", 0)
    jobs.run_word_count(spark, landing=landing, work=f"{scratch_dir}/work")
    deliver("second", "late", 30)
    jobs.run_word_count(spark, landing=landing, work=f"{scratch_dir}/work")
    assert {r[0] for r in jobs.word_count_table(spark, f"{scratch_dir}/work").collect()} == {"early", "late"}
