"""Call detail records: parsing, per-call minutes, and STD minutes per caller.

Lines are ``from_phone|to_phone|start|end|std_flag``. A call is long-distance (STD) when the flag is exactly
``1``. Each call's duration is truncated to whole minutes before summing, negative durations included, and
the heavy-caller threshold applies once to the full total (not to partial sums).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.fields import check_on_error, fail_unless, split_fields
from sparkmill.functions.times import file_day, minutes_between, parse_timestamp

CALL_FIELDS = ("from_phone", "to_phone", "start", "end", "std_flag")


def is_readable_call(value: Column) -> Column:
    """Whether the line has five fields or more and two valid times."""
    parts = split_fields(value, "|")
    times = [parse_timestamp(F.get(parts, i)).isNotNull() for i in (2, 3)]
    return (F.size(parts) >= 5) & times[0] & times[1]


def call_records(lines: DataFrame, keep: Sequence[str] = ("file", "line_no"), on_error: str = "fail") -> DataFrame:
    """Typed calls, one per line; a line with fewer than five fields fails the job, or with
    ``on_error="drop"`` is left out. A time that does not parse is null, and so are its minutes."""
    check_on_error(on_error)
    parts = split_fields(F.col("value"), "|")
    if on_error == "fail":
        checked = fail_unless(F.size(parts) >= 5, parts, F.concat(
            F.lit("call line with fewer than five fields: '"), F.col("value"), F.lit("'")))
        df = lines.select(*keep, checked.alias("_f"))
    else:
        df = lines.select(*keep, parts.alias("_f")).where(F.size("_f") >= 5)
    f = F.col("_f")
    df = df.select(
        *keep,
        F.get(f, 0).alias("from_phone"),
        F.get(f, 1).alias("to_phone"),
        parse_timestamp(F.get(f, 2)).alias("start_time"),
        parse_timestamp(F.get(f, 3)).alias("end_time"),
        F.get(f, 4).alias("std_flag"),
    )
    return df.withColumn("minutes", minutes_between(F.col("start_time"), F.col("end_time")))


def std_calls(calls: DataFrame, flag: str = "1") -> DataFrame:
    """Long-distance calls: the flag compared as text, so ``01`` and `` 1`` do not match."""
    return calls.where(F.col("std_flag") == flag)


def std_minutes_per_caller(calls: DataFrame, flag: str = "1") -> DataFrame:
    """Sum of per-call minutes of each caller's STD calls; calls with an invalid time add nothing."""
    return (std_calls(calls, flag).groupBy(F.col("from_phone").alias("phone"))
            .agg(F.sum("minutes").cast("bigint").alias("minutes")))


def std_minutes_by_arrival_day(calls: DataFrame, flag: str = "1") -> DataFrame:
    """STD calls and minutes per caller per ``arrival_day`` (the day in the name of the file that
    delivered the records), with the part that arrived late: calls that started on an earlier day.

    Summed over arrival days the minutes equal the caller's total; ``late_minutes`` is how much of each
    day's delivery changes totals of days already reported (0 when nothing arrived late). Calls with an
    invalid time add no minutes and are not late.
    """
    std = std_calls(calls, flag).withColumn("arrival_day", file_day(F.col("file")))
    late = F.to_date(F.col("start_time")) < F.col("arrival_day")
    return (std.groupBy(F.col("from_phone").alias("phone"), "arrival_day")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("minutes").cast("bigint").alias("minutes"),
                 F.count_if(late).alias("late_calls"),
                 F.coalesce(F.sum(F.when(late, F.col("minutes"))), F.lit(0)).cast("bigint")
                 .alias("late_minutes")))


def heavy_std_callers(calls: DataFrame, min_minutes: int = 60, flag: str = "1") -> DataFrame:
    """Callers whose total STD minutes reach ``min_minutes`` (inclusive)."""
    return std_minutes_per_caller(calls, flag).where(F.col("minutes") >= min_minutes)


def std_minute_quantiles(calls: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                         names: Sequence[str] = ("p50", "p90", "p99"), accuracy: int = 10_000,
                         flag: str = "1") -> DataFrame:
    """Approximate quantiles of per-call STD minutes (Greenwald-Khanna sketches merged across tasks).

    The rank error is at most 1/``accuracy`` of the number of calls, with memory bounded by ``accuracy``.
    """
    valid = std_calls(calls, flag).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", list(probabilities), accuracy)
    return valid.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """For each ``day`` the largest number of ``calls`` in progress at one moment, and ``peak_time``, when that
    number was first reached.

    A call is in progress from its start up to, but not including, its end, on every day it touches. Calls without
    a time, or that do not end after they start, are left out. Starts and ends are summed per second before the
    running total, so a day has at most 86,401 rows to order, however many calls it has.
    """
    day = F.col("day").cast("timestamp_ntz")
    after = day + F.expr("interval 1 day")
    last = F.to_date(F.col("end_time") - F.expr("interval 1 second"))
    by_day = calls.where("start_time < end_time").select(
        "start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), last)).alias("day"))
    changes = by_day.select("day", F.inline(F.array(
        F.struct(F.greatest("start_time", day).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.least("end_time", after).alias("moment"), F.lit(-1).alias("change")))))
    so_far = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (changes.groupBy("day", "moment").agg(F.sum("change").alias("change"))
               .select("day", "moment", F.sum("change").over(so_far).alias("calls")))
    first = F.min(F.struct((-F.col("calls")).alias("fewer"), "moment"))
    return running.groupBy("day").agg(first.alias("_p")).select(
        "day", (-F.col("_p.fewer")).alias("calls"), F.col("_p.moment").alias("peak_time"))


def overlapping_calls(calls: DataFrame) -> DataFrame:
    """Calls (``call``, from_phone, start_time, end_time) during which their number was in another call: ``phone``,
    the call with its times, and ``others``, how many calls it overlaps.

    A call overlaps those that started before it ended, less those that had ended when it started. Both numbers
    are running counts over the number's starts and ends, so no pairs of calls are built. The counts run within one
    hour and add what earlier hours had, so a busy number is spread over its hours. Each call goes to the hours of
    its start and end. Those that begin and end with no other call in between are left out there; only the rest is
    moved again to be summed. Calls without a time, or that do not end after they start, are left out.
    """
    def hour(time: str) -> Column:
        return F.expr(f"cast(cast({time} - timestamp_ntz '1970-01-01' as interval hour) as bigint)")

    placed = calls.where("start_time < end_time").select("call", "from_phone", "start_time", "end_time")
    hours = placed.select("from_phone", F.inline(F.array(
        F.struct(hour("start_time").alias("hour"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(hour("end_time").alias("hour"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    before = Window.partitionBy("from_phone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.groupBy("from_phone", "hour").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).select(
        "from_phone", "hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in ("starts", "ends")])
    moments = placed.select("*", F.inline(F.array(
        F.struct(F.col("start_time").alias("moment"), hour("start_time").alias("hour"), F.lit(1).alias("starts")),
        F.struct(F.col("end_time").alias("moment"), hour("end_time").alias("hour"), F.lit(0).alias("starts")))))
    # Ends come before starts of the same moment: such calls do not overlap.
    in_hour = Window.partitionBy("from_phone", "hour").orderBy("moment", "starts")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.select(
        "*", F.sum("starts").over(so_far).alias("started"), F.sum(1 - F.col("starts")).over(so_far).alias("ended"),
        F.lag("starts", 1, 0).over(in_hour).alias("start_before"), F.lead("starts", 1, 1).over(in_hour).alias("start_after"))
    counted = counted.join(earlier, ["from_phone", "hour"]).select(
        *placed.columns, "starts", "start_before", "start_after",
        (F.col("earlier_starts") + F.col("started")).alias("started"), (F.col("earlier_ends") + F.col("ended")).alias("ended"))
    alone = F.expr("if(starts = 1, started - ended = 1 and start_after = 0, started = ended and start_before = 1)")
    others = F.sum(F.when(F.col("starts") == 1, -F.col("ended")).otherwise(F.col("started"))) - 1
    return (counted.where(~alone).groupBy(F.col("from_phone").alias("phone"), "call", "start_time", "end_time")
            .agg(others.alias("others")).where("others > 0"))
