"""Payroll lines: typed records, pay per line, and average pay.

Lines are comma-separated with no quoting: last name, first name, job title, department, employment,
pay basis, typical hours, annual salary, hourly rate. Salaried lines leave the hours and rate empty.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.fields import decimal_field, fail_unless, split_fields, strict_decimal
from sparkmill.sources.delimited import read_delimited

PAYROLL_FIELDS = (
    ("last_name", "string", True), ("first_name", "string", True), ("job_title", "string", True),
    ("department", "string", True), ("employment", "string", True), ("pay_basis", "string", True),
    ("hours", "double", True), ("salary", "double", True), ("hourly_rate", "double", True),
)


def is_readable_pay(value: Column) -> Column:
    """Whether neither ``payroll_records`` nor ``employee_pay`` fails on the line."""
    kept, p = split_fields(value, ","), split_fields(value, ",", drop_trailing_empty=True)
    numbers = [decimal_field(F.get(kept, i), nullable=True)[1] for i in (6, 7, 8)]
    hours, salary, rate = [F.coalesce(decimal_field(F.get(p, i))[1], F.lit(False)) for i in (6, 7, 8)]
    paid = F.when(F.get(p, 5) == "Salary", salary).otherwise(hours & rate)
    return reduce(and_, numbers, F.get(p, 1).isNotNull() & paid)


def payroll_records(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed payroll records; empty or absent fields are null, a non-number in a number field fails the
    job, or with ``on_error="drop"`` its line is left out."""
    return read_delimited(lines, ",", PAYROLL_FIELDS, on_error=on_error)


def employee_pay(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """``name`` (first name immediately followed by last name) and ``pay`` for every line.

    Pay is the salary when the pay basis is exactly ``Salary``, else hours x hourly rate x ``weeks``.
    A field the pay needs that is missing, empty or not a number fails the job.
    """
    f = split_fields(F.col("value"), ",", drop_trailing_empty=True)
    df = lines.select("file", "line_no", f.alias("_f"))
    p = F.col("_f")
    salaried = F.get(p, 5) == "Salary"
    name = F.concat(
        fail_unless(F.get(p, 1).isNotNull(), F.get(p, 1), F.concat(F.lit("missing first name: "), F.array_join(p, ","))),
        F.get(p, 0))
    pay = F.when(salaried, strict_decimal(F.get(p, 7), "salary")).otherwise(
        strict_decimal(F.get(p, 6), "hours") * strict_decimal(F.get(p, 8), "hourly_rate") * F.lit(float(weeks)))
    return df.select("file", "line_no", name.alias("name"), pay.alias("pay"))


def average_pay_by_name(pay: DataFrame) -> DataFrame:
    """Mean pay per exact name (case and trailing spaces matter; equal names merge)."""
    return pay.groupBy("name").agg(F.avg("pay").alias("avg_pay"))


def average_salary(pay: DataFrame) -> DataFrame:
    """Company-wide average: the unweighted mean of the per-name means."""
    return average_pay_by_name(pay).agg(F.avg("avg_pay").alias("avg_salary"))
