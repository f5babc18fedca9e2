"""Daily weather summaries in fixed-width lines: hot and cold days, and yearly maxima.

Positions are 0-based and end-exclusive: station [0,5), date [6,14), maximum [39,45), minimum [47,53).
The six-character temperature windows are read literally, so the seven-character missing-value sentinel
``-9999.0`` loses its sign and reads 9999.0 (and then counts as a hot reading); this is the published
layout of the hot/cold day records and is kept on purpose.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.fields import decimal_field, fail_unless
from sparkmill.sources.delimited import read_fixed_width

WEATHER_LAYOUT = (
    ("station", 0, 5, "trimmed"),
    ("date", 6, 14, "string"),
    ("max_temp", 39, 45, "double"),
    ("min_temp", 47, 53, "double"),
)
# The whole temperature fields, in which the missing-value sentinel keeps its sign.
FULL_LAYOUT = (
    ("station", 0, 5, "trimmed"),
    ("date", 6, 14, "string"),
    ("max_temp", 38, 45, "double"),
    ("min_temp", 46, 53, "double"),
)
HOT, COLD = "Hot Day", "Cold Day"
SENTINEL = "-9999.0"


def is_readable_reading(value: Column) -> Column:
    """Whether ``weather_records`` reads the line without failing."""
    numbers = [decimal_field(F.trim(F.substring(value, start + 1, end - start)))[1]
               for _, start, end, dtype in WEATHER_LAYOUT if dtype == "double"]
    return reduce(and_, numbers, F.length(value) >= max(end for _, _, end, _ in WEATHER_LAYOUT))


def weather_records(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed readings; a short line or a temperature that is not a number fails the job, or with
    ``on_error="drop"`` is left out."""
    return read_fixed_width(lines, WEATHER_LAYOUT, on_error=on_error)


def hot_cold_days(records: DataFrame, hot: float = 40.0, cold: float = 10.0, dedupe: bool = False) -> DataFrame:
    """``(kind, date, temperature)`` rows: a hot row when max > ``hot``, a cold row when min < ``cold``.

    One line yields none, one or both rows, in a single projection with no shuffle. With ``dedupe`` one
    row per (kind, date) remains, holding the hottest or coldest reading over all stations.
    """
    readings = F.array(
        F.struct(F.lit(HOT).alias("kind"), F.col("date"), F.col("max_temp").alias("temperature"),
                 (F.col("max_temp") > hot).alias("keep")),
        F.struct(F.lit(COLD).alias("kind"), F.col("date"), F.col("min_temp").alias("temperature"),
                 (F.col("min_temp") < cold).alias("keep")),
    )
    rows = (records.select(F.inline(F.filter(readings, lambda r: r["keep"])))
            .select("kind", "date", "temperature"))
    if not dedupe:
        return rows
    return (rows.groupBy("kind", "date")
            .agg(F.max("temperature").alias("_hi"), F.min("temperature").alias("_lo"))
            .select("kind", "date",
                    F.when(F.col("kind") == HOT, F.col("_hi")).otherwise(F.col("_lo")).alias("temperature")))


def year_temperature_pairs(lines: DataFrame) -> DataFrame:
    """``(year, temperature)`` pairs: year from [6,10), the whole-degree maximum from the seven-character
    field [38,45), truncated toward zero; lines holding the missing-value sentinel give no pair."""
    field = F.trim(F.substring("value", 39, 7))
    return (lines.where(field != SENTINEL)
            .select(F.substring("value", 7, 4).alias("year"),
                    F.trim(F.substring("value", 39, 7)).cast("double").cast("int").alias("temperature")))


def max_temperature(pairs: DataFrame, floor: int | None = 0) -> DataFrame:
    """Highest temperature per year; with ``floor`` it is never reported below that value."""
    top = F.max("temperature")
    if floor is not None:
        top = F.greatest(top, F.lit(floor))
    return pairs.groupBy("year").agg(top.cast("int").alias("max_temp"))


def daily_extremes(lines: DataFrame) -> DataFrame:
    """One row per station and day with a line: the highest maximum and the lowest minimum, null where every line
    has the missing value. A line that cannot be read, its date included, fails the job."""
    day = F.when(F.col("date").rlike(r"^[0-9]{8}\z"), F.try_to_date("date", "yyyyMMdd"))
    missing = float(SENTINEL)
    return (read_fixed_width(lines, FULL_LAYOUT, keep=())
            .withColumn("day", fail_unless(day.isNotNull(), day, F.concat(F.lit("not a date: "), "date")))
            .groupBy("station", "day").agg(F.max(F.nullif("max_temp", F.lit(missing))).alias("max_temp"),
                                           F.min(F.nullif("min_temp", F.lit(missing))).alias("min_temp")))


def filled_readings(lines: DataFrame) -> DataFrame:
    """Each station's daily maximum and minimum, missing ones taken from the straight line between the nearest
    readings before and after; ``max_filled`` and ``min_filled`` tell which. Where one side has no reading, the
    value stays null. Days without a line get no row. A window holds no more rows than a station has days."""
    before = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("station").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = daily_extremes(lines)
    columns = []
    for name in ("max_temp", "min_temp"):
        reading = F.when(F.col(name).isNotNull(), F.struct("day", name))
        left, right = F.last(reading, ignorenulls=True).over(before), F.first(reading, ignorenulls=True).over(after)
        share = F.date_diff("day", left["day"]) / F.date_diff(right["day"], left["day"])
        columns.append(F.coalesce(F.col(name), left[name] + (right[name] - left[name]) * share).alias(f"{name}_now"))
    filled = [(F.col(name).isNull() & F.col(f"{name}_now").isNotNull()).alias(f"{name[:3]}_filled") for name in ("max_temp", "min_temp")]
    return rows.select("*", *columns).select("station", F.col("day").alias("date"), F.col("max_temp_now").alias("max_temp"),
                                             F.col("min_temp_now").alias("min_temp"), *filled)


def hot_cold_spells(lines: DataFrame, hot: float = 40.0, cold: float = 10.0) -> DataFrame:
    """Each station's longest runs of consecutive hot days (maximum above ``hot``) and cold days (minimum below
    ``cold``): ``first_day``, ``last_day``, ``days`` and the most ``extreme`` reading.

    Of several lines for a station and date the highest maximum and the lowest minimum count; missing values do
    not. A line that cannot be read, its date included, fails the job. Readings are reduced to one row per station
    and day before runs are found, so a window holds no more rows than a station has days.
    """
    kinds = daily_extremes(lines).select("station", "day", F.inline(F.array(
        F.struct(F.lit(HOT).alias("kind"), F.when(F.col("max_temp") > hot, F.col("max_temp")).alias("reading")),
        F.struct(F.lit(COLD).alias("kind"), F.when(F.col("min_temp") < cold, F.col("min_temp")).alias("reading")),
    ))).where("reading is not null")
    # Within a run, the day and its position among the station's days of that kind grow together.
    position = F.row_number().over(Window.partitionBy("station", "kind").orderBy("day"))
    return (kinds.withColumn("run", F.date_sub("day", position)).groupBy("station", "kind", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
                 F.max("reading").alias("_hi"), F.min("reading").alias("_lo"))
            .select("station", "kind", "first_day", "last_day", "days",
                    F.when(F.col("kind") == HOT, F.col("_hi")).otherwise(F.col("_lo")).alias("extreme")))
