"""Patient jobs over the ``patient_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.operators import patients as ops
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_records

TABLE = "patient_lines"


def patient_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.patient_records(read_table(spark, folder, TABLE))


def patient_anonymous_release(spark: SparkSession, folder: str) -> DataFrame:
    """Diseases for publication, with age and weight so coarse that at least ten patients fit each combination."""
    return ops.anonymous_release(ops.patient_records(read_table(spark, folder, TABLE).dropDuplicates(["value"])))


def redact_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.redact_patient_records(read_table(spark, folder, TABLE))


def encrypt_patient_records(spark: SparkSession, folder: str, key: str | bytes) -> DataFrame:
    return ops.encrypt_patient_records(read_table(spark, folder, TABLE), key)


def write_patient_records(df: DataFrame, out: str) -> None:
    """Write the nine fields comma-joined per record, no header; empty fields keep their place."""
    write_records(df, out, ops.PATIENT_FIELDS, sep=",")


REDACT_PATIENT_RECORDS_SQL = """
with f as (select file, line_no, string_split(value, '|') p from patient_lines)
select file, line_no, p[1] patient_id, 'null' name, 'null' dob, 'null' phone, 'null' email, 'null' ssn,
       p[7] gender, 'null' disease, p[9] weight
from f"""

PATIENT_RECORDS_SQL = """
with f as (select file, line_no, string_split(value, '|') p from patient_lines)
select file, line_no, cast(nullif(p[1], '') as bigint) patient_id, nullif(p[2], '') name,
       cast(strptime(nullif(p[3], ''), '%m/%d/%Y') as date) birth_date, nullif(p[4], '') phone,
       nullif(p[5], '') email, nullif(p[6], '') ssn, nullif(p[7], '') gender, nullif(p[8], '') disease,
       cast(nullif(p[9], '') as int) weight
from f"""
