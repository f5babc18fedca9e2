"""Payroll jobs over the ``payroll_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.operators import payroll as ops
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_key_values

TABLE = "payroll_lines"


def payroll_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.payroll_records(read_table(spark, folder, TABLE))


def employee_pay(spark: SparkSession, folder: str) -> DataFrame:
    return ops.employee_pay(read_table(spark, folder, TABLE))


def average_pay_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return ops.average_pay_by_name(employee_pay(spark, folder))


def average_salary_overall(spark: SparkSession, folder: str) -> DataFrame:
    return ops.average_salary(employee_pay(spark, folder))


def write_average_pay_by_employee(spark: SparkSession, folder: str, out: str) -> None:
    write_key_values(average_pay_by_employee(spark, folder), out, "name", "avg_pay")


_FIELDS = """
with f as (select file, line_no, string_split(value, ',') p from payroll_lines)"""
PAYROLL_RECORDS_SQL = _FIELDS + """
select file, line_no, nullif(p[1], '') last_name, nullif(p[2], '') first_name, nullif(p[3], '') job_title,
       nullif(p[4], '') department, nullif(p[5], '') employment, nullif(p[6], '') pay_basis,
       cast(nullif(p[7], '') as double) as hours, cast(nullif(p[8], '') as double) salary,
       cast(nullif(p[9], '') as double) hourly_rate
from f"""
EMPLOYEE_PAY_SQL = _FIELDS + """
select file, line_no, p[2] || p[1] name,
       case when p[6] = 'Salary' then cast(p[8] as double) else cast(p[7] as double) * cast(p[9] as double) * 4 end pay
from f"""
AVERAGE_PAY_BY_EMPLOYEE_SQL = "with e as (" + EMPLOYEE_PAY_SQL + ") select name, avg(pay) avg_pay from e group by name"
AVERAGE_SALARY_OVERALL_SQL = "select avg(avg_pay) avg_salary from (" + AVERAGE_PAY_BY_EMPLOYEE_SQL + ")"
