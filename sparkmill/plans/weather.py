"""Weather jobs over the ``weather_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import weather as ops
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_key_values

TABLE = "weather_lines"


def weather_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.weather_records(read_table(spark, folder, TABLE))


def hot_cold_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hot_cold_days(weather_records(spark, folder))


def hot_cold_days_deduped(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hot_cold_days(weather_records(spark, folder), dedupe=True)


def yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temperature(ops.year_temperature_pairs(read_table(spark, folder, TABLE)))


def yearly_max_temperature_unfloored(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temperature(ops.year_temperature_pairs(read_table(spark, folder, TABLE)), floor=None)


def hot_cold_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's unbroken runs of hot and of cold days."""
    return ops.hot_cold_spells(read_table(spark, folder, TABLE))


def weather_filled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily temperatures, with gaps filled from the readings before and after."""
    return ops.filled_readings(read_table(spark, folder, TABLE))


def write_hot_cold_days(spark: SparkSession, folder: str, out: str) -> None:
    """Write ``kind date<TAB>temperature`` lines ordered by the key text, replacing ``out``."""
    df = hot_cold_days(spark, folder)
    key = F.concat_ws(" ", "kind", "date")
    write_key_values(df, out, key, "temperature", order_by=[key])


def write_yearly_max_temperature(spark: SparkSession, folder: str, out: str) -> None:
    write_key_values(yearly_max_temperature(spark, folder), out, "year", "max_temp")


_WEATHER = """
with w as (
  select file, line_no, trim(substr(value, 1, 5)) station, substr(value, 7, 8) date,
         cast(trim(substr(value, 40, 6)) as double) max_temp, cast(trim(substr(value, 48, 6)) as double) min_temp
  from weather_lines
), hc as (
  select 'Hot Day' kind, date, max_temp temperature from w where max_temp > 40.0
  union all
  select 'Cold Day' kind, date, min_temp temperature from w where min_temp < 10.0
)"""

WEATHER_RECORDS_SQL = _WEATHER + " select file, line_no, station, date, max_temp, min_temp from w"
HOT_COLD_DAYS_SQL = _WEATHER + " select kind, date, temperature from hc"
HOT_COLD_DAYS_DEDUPED_SQL = _WEATHER + """
select kind, date, case when kind = 'Hot Day' then max(temperature) else min(temperature) end temperature
from hc group by kind, date"""

_PAIRS = """
with p as (
  select substr(value, 7, 4) as "year", cast(trunc(cast(trim(substr(value, 39, 7)) as double)) as int) temperature
  from weather_lines where trim(substr(value, 39, 7)) <> '-9999.0'
)"""
YEARLY_MAX_TEMPERATURE_SQL = _PAIRS + ' select "year", greatest(max(temperature), 0) max_temp from p group by "year"'
YEARLY_MAX_TEMPERATURE_UNFLOORED_SQL = _PAIRS + ' select "year", max(temperature) max_temp from p group by "year"'

HOT_COLD_SPELLS_SQL = """
with r as (
  select trim(substr(value, 1, 5)) station, strptime(substr(value, 7, 8), '%Y%m%d')::date as "day",
         max(nullif(trim(substr(value, 39, 7))::double, -9999.0)) hi,
         min(nullif(trim(substr(value, 47, 7))::double, -9999.0)) lo
  from weather_lines group by 1, 2
), k as (
  select station, 'Hot Day' kind, "day", hi reading from r where hi > 40.0
  union all
  select station, 'Cold Day', "day", lo from r where lo < 10.0
), s as (
  select *, case when lag("day") over w = "day" - 1 then 0 else 1 end starts from k
  window w as (partition by station, kind order by "day")
), n as (
  select *, sum(starts) over (partition by station, kind order by "day") spell from s
)
select station, kind, min("day") first_day, max("day") last_day, count(*)::int as "days",
       case when kind = 'Hot Day' then max(reading) else min(reading) end extreme
from n group by station, kind, spell"""

WEATHER_FILLED_READINGS_SQL = """
with r as (
  select trim(substr(value, 1, 5)) station, strptime(substr(value, 7, 8), '%Y%m%d')::date as "day",
         max(nullif(trim(substr(value, 39, 7))::double, -9999.0)) hi,
         min(nullif(trim(substr(value, 47, 7))::double, -9999.0)) lo
  from weather_lines group by 1, 2
), h as (select station, "day", hi from r where hi is not null), l as (select station, "day", lo from r where lo is not null), f as (
  select r.station, r."day", r.hi, r.lo,
         h1.hi + (h2.hi - h1.hi) * (r."day" - h1."day") / nullif(h2."day" - h1."day", 0) hi_line,
         l1.lo + (l2.lo - l1.lo) * (r."day" - l1."day") / nullif(l2."day" - l1."day", 0) lo_line
  from r asof left join h h1 on r.station = h1.station and r."day" >= h1."day"
         asof left join h h2 on r.station = h2.station and r."day" <= h2."day"
         asof left join l l1 on r.station = l1.station and r."day" >= l1."day"
         asof left join l l2 on r.station = l2.station and r."day" <= l2."day"
)
select station, "day" as date, coalesce(hi, hi_line) max_temp, coalesce(lo, lo_line) min_temp,
       hi is null and hi_line is not null max_filled, lo is null and lo_line is not null min_filled
from f"""
