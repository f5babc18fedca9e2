"""Parsing call times and measuring call durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day, optionally followed by a space and hour:minute:second; one or two digits for every part
# but the year. Anything else (other separators, a 'T', fractions, zones, padding) is not a call time.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"


def parse_timestamp(col: Column) -> Column:
    """Zone-less timestamp from ``yyyy-M-d H:m:s`` or a bare date (midnight); null when not a real time.

    Impossible calendar values (30 February, hour 25) are null rather than rolled over.
    """
    return F.when(col.rlike(TIME_SHAPE), col.try_cast("timestamp_ntz"))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (119 s is 1, -61 s is -1).

    Call times have no zone, so clock changes in the session's zone do not count."""
    return (end - start).cast("interval minute").cast("bigint")


# A delivery day written into a file name, such as ``cdr-2026-03-01-000.txt``: four-digit year, month, day.
FILE_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def file_day(file: Column) -> Column:
    """The first ``yyyy-MM-dd`` in a file name, as a date; null when there is none or it is no real date."""
    return F.regexp_extract(file, FILE_DAY, 1).try_cast("date")
