"""Finding bad lines before a run: every delivered line that a batch job would reject or fail on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import calls, patents, patients, payroll, plays, weather
from sparkmill.sources.lines import read_table

READABLE = {
    "play_lines": plays.is_readable_play,
    "call_lines": calls.is_readable_call,
    "weather_lines": weather.is_readable_reading,
    "patent_lines": patents.is_readable_citation,
    "payroll_lines": payroll.is_readable_pay,
    "patient_lines": patients.is_readable_patient,
}


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """The lines of table ``source`` that its jobs cannot read, unchanged and with their location. One pass, no
    shuffle; no line makes it fail."""
    readable = F.coalesce(READABLE[source](F.col("value")), F.lit(False))
    return lines.where(~readable).select(F.lit(source).alias("source"), "file", "line_no", "value")


def rejected_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [rejected_lines(read_table(spark, folder, t), t) for t in READABLE])


REJECTED_LINES_REPORT_SQL = r"""
with play as (select *, regexp_replace(value, '[|]+$', '') v from play_lines),
call as (select *, string_split(value, '|') p from call_lines),
pay as (select *, string_split(value, ',') p from payroll_lines),
patient as (select *, string_split(value, '|') p from patient_lines)
select 'play_lines' source, file, line_no, value from play
where not coalesce(regexp_full_match(v, '([+-]?[0-9]+[|]){4}[+-]?[0-9]+'), false)
union all
select 'call_lines', file, line_no, value from call
where value is null or len(p) < 5
   or not regexp_full_match(p[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
   or not regexp_full_match(p[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
   or coalesce(try_strptime(p[3], '%Y-%m-%d %H:%M:%S'), try_strptime(p[3], '%Y-%m-%d')) is null
   or coalesce(try_strptime(p[4], '%Y-%m-%d %H:%M:%S'), try_strptime(p[4], '%Y-%m-%d')) is null
union all
select 'weather_lines', file, line_no, value from weather_lines
where value is null or length(value) < 53
   or not regexp_full_match(trim(substr(value, 40, 6)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
   or not regexp_full_match(trim(substr(value, 48, 6)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
union all
select 'patent_lines', file, line_no, value from patent_lines
where value is null or len(list_filter(string_split(value, ','), lambda x: x <> '')) % 2 = 1
union all
select 'payroll_lines', file, line_no, value from pay
where value is null or len(p) < 2
   or case when p[6] = 'Salary' then try_cast(p[8] as double) is null
           else try_cast(p[7] as double) is null or try_cast(p[9] as double) is null end
   or exists (select 1 from unnest(p[7:9]) t(x) where x <> '' and try_cast(x as double) is null)
union all
select 'patient_lines', file, line_no, value from patient
where value is null or len(p) <> 9
   or p[1] <> '' and try_cast(p[1] as bigint) is null or p[9] <> '' and try_cast(p[9] as int) is null
   or p[3] <> '' and try_strptime(p[3], '%m/%d/%Y') is null"""
