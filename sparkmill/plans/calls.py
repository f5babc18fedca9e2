"""Call-record jobs over the ``call_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import calls as ops
from sparkmill.operators.profile import query_records
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_key_values

TABLE = "call_lines"


def call_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.call_records(read_table(spark, folder, TABLE))


def std_minutes_per_caller(spark: SparkSession, folder: str) -> DataFrame:
    return ops.std_minutes_per_caller(call_records(spark, folder))


def heavy_std_callers(spark: SparkSession, folder: str, min_minutes: int = 60) -> DataFrame:
    return ops.heavy_std_callers(call_records(spark, folder), min_minutes)


def call_minutes_by_arrival_day(spark: SparkSession, folder: str) -> DataFrame:
    """STD calls and minutes per caller per delivery day, and how much of it arrived late."""
    return ops.std_minutes_by_arrival_day(call_records(spark, folder))


def call_minutes_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.std_minute_quantiles(call_records(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of simultaneous calls per day, to size the network; a line delivered twice is one call."""
    lines = read_table(spark, folder, TABLE).select("value").distinct()
    return ops.peak_concurrent_calls(ops.call_records(lines, keep=()))


def overlapping_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls placed while the same number was in another call: a copied SIM card, or wrong billing."""
    lines = read_table(spark, folder, TABLE).select(F.col("value"), F.col("value").alias("call")).distinct()
    return ops.overlapping_calls(ops.call_records(lines, keep=("call",)))


PHONES_IN_BOTH_ROLES = """
SELECT p.phone, p.placed, r.received
FROM (SELECT from_phone AS phone, count(*) AS placed FROM calls GROUP BY from_phone) p
JOIN (SELECT to_phone AS phone, count(*) AS received FROM calls GROUP BY to_phone) r ON p.phone = r.phone"""


def records_by_sql(spark: SparkSession, folder: str, statement: str = PHONES_IN_BOTH_ROLES) -> DataFrame:
    """An analyst's own question about the parsed ``calls``; by default, which numbers both place and receive calls."""
    return query_records({"calls": call_records(spark, folder)}, statement)


def write_heavy_std_callers(spark: SparkSession, folder: str, out: str, min_minutes: int = 60) -> None:
    """Write ``phone<TAB>minutes`` lines ordered by phone; fails when ``out`` already exists."""
    write_key_values(heavy_std_callers(spark, folder, min_minutes), out, "phone", "minutes",
                     mode="errorifexists")


_TIMES = r""", t as (
  select file, line_no, p[1] from_phone, p[2] to_phone, p[5] std_flag,
    case when regexp_full_match(p[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
         then coalesce(try_strptime(p[3], '%Y-%m-%d %H:%M:%S'), try_strptime(p[3], '%Y-%m-%d')) end start_time,
    case when regexp_full_match(p[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
         then coalesce(try_strptime(p[4], '%Y-%m-%d %H:%M:%S'), try_strptime(p[4], '%Y-%m-%d')) end end_time
  from c
), m as (
  select *, cast(trunc((epoch(end_time) - epoch(start_time)) / 60) as bigint) as "minutes" from t
)"""
_CALLS = "with c as (select file, line_no, string_split(value, '|') p from call_lines)" + _TIMES

CALL_RECORDS_SQL = _CALLS + """
select file, line_no, from_phone, to_phone, start_time, end_time, std_flag, "minutes" from m"""

STD_MINUTES_PER_CALLER_SQL = _CALLS + """
select from_phone phone, sum("minutes")::bigint as "minutes" from m where std_flag = '1' group by 1"""

HEAVY_STD_CALLERS_SQL = _CALLS + """
select from_phone phone, sum("minutes")::bigint as "minutes" from m where std_flag = '1' group by 1
having sum("minutes") >= 60"""

CALL_MINUTES_BY_ARRIVAL_DAY_SQL = _CALLS + """, d as (
  select *, try_cast(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) as date) arrival_day,
         cast(start_time as date) start_day
  from m where std_flag = '1'
)
select from_phone phone, arrival_day, count(*) calls, sum("minutes")::bigint as "minutes",
       count(*) filter (where start_day < arrival_day) late_calls,
       coalesce(sum("minutes") filter (where start_day < arrival_day), 0)::bigint late_minutes
from d group by 1, 2"""

PEAK_CONCURRENT_CALLS_SQL = """
with c as (
  select any_value(file) file, any_value(line_no) line_no, string_split(value, '|') p from call_lines group by value
)""" + _TIMES + """, k as (
  select start_time s, end_time e from m where start_time < end_time
), d as (
  select distinct unnest(generate_series(date_trunc('day', s), e - interval 1 second, interval 1 day)) as "day" from k
), i as (
  select distinct s as "at" from k union select "day" from d
), n as (
  select i."at", count(*) calls from i join k on k.s <= i."at" and k.e > i."at" group by 1
)
select cast("at" as date) as "day", max(calls) calls, arg_min("at", (-calls, "at")) peak_time from n group by 1"""

OVERLAPPING_CALLS_SQL = """
with c as (
  select value, any_value(file) file, any_value(line_no) line_no, string_split(value, '|') p from call_lines group by value
)""" + _TIMES.replace("select file, line_no,", "select value, file, line_no,", 1) + """, k as (
  select value, from_phone, start_time s, end_time e from m where start_time < end_time
)
select a.from_phone phone, a.value "call", a.s start_time, a.e end_time, count(*) others
from k a join k b on a.from_phone = b.from_phone and a.value <> b.value and a.s < b.e and b.s < a.e
group by 1, 2, 3, 4"""

RECORDS_BY_SQL_SQL = _CALLS + ", calls as (select * from m)" + PHONES_IN_BOTH_ROLES
