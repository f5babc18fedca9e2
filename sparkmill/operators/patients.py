"""Patient records: parsing and de-identification.

Lines are ``patient_id|name|dob|phone|email|ssn|gender|disease|weight``; every line must have exactly nine
fields and empty fields keep their place. De-identification touches six personal fields and copies the id,
gender and weight. Both forms are projections: no shuffle, one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.crypto import aes_base64, check_aes_key
from sparkmill.functions.fields import check_on_error, fail_unless, integer_field, split_fields, strict_integer
from sparkmill.session import ensure_checkpoint_folder

PATIENT_FIELDS = ("patient_id", "name", "dob", "phone", "email", "ssn", "gender", "disease", "weight")
PROTECTED = ("name", "dob", "phone", "email", "ssn", "disease")
REDACTED = "null"


def patient_fields(lines: DataFrame, keep: Sequence[str] = ("file", "line_no"), on_error: str = "fail") -> DataFrame:
    """The nine fields as text, unchanged; a line with another field count fails the job, or with
    ``on_error="drop"`` is left out."""
    check_on_error(on_error)
    parts = split_fields(F.col("value"), "|")
    if on_error == "fail":
        checked = fail_unless(F.size(parts) == len(PATIENT_FIELDS), parts, F.concat(
            F.lit("patient line without nine fields: '"), F.col("value"), F.lit("'")))
        df = lines.select(*keep, checked.alias("_f"))
    else:
        df = lines.select(*keep, parts.alias("_f")).where(F.size("_f") == len(PATIENT_FIELDS))
    return df.select(*keep, *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(PATIENT_FIELDS)])


def is_birth_date(dob: Column) -> Column:
    """Whether the text is empty or a real date ``M/D/yyyy``."""
    return (dob == "") | (dob.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
                          & F.try_to_timestamp(dob, F.lit("M/d/yyyy")).isNotNull())


def is_readable_patient(value: Column) -> Column:
    """Whether ``patient_records`` reads the line without failing."""
    parts = split_fields(value, "|")
    return ((F.size(parts) == len(PATIENT_FIELDS)) & is_birth_date(F.get(parts, 2))
            & integer_field(F.get(parts, 0), "bigint", nullable=True)[1]
            & integer_field(F.get(parts, 8), "int", nullable=True)[1])


def _text(c: str):
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def patient_records(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed patients: integer id and weight, a birth date from ``M/D/yyyy``, empty fields as null. A bad
    id, weight or birth date fails the job, or with ``on_error="drop"`` its line is left out."""
    raw = patient_fields(lines, on_error=on_error)
    dob = F.col("dob")
    dob_ok = is_birth_date(dob)
    birth = F.when(dob == "", None).otherwise(F.to_date(dob, "M/d/yyyy"))
    texts = [_text(c) for c in ("name", "phone", "email", "ssn", "gender", "disease")]
    if on_error == "drop":
        patient_id, id_ok = integer_field(F.col("patient_id"), "bigint", nullable=True)
        weight, weight_ok = integer_field(F.col("weight"), "int", nullable=True)
        return raw.where(dob_ok & id_ok & weight_ok).select(
            "file", "line_no", patient_id.alias("patient_id"), texts[0], birth.alias("birth_date"), *texts[1:],
            weight.alias("weight"))
    birth = fail_unless(dob_ok, birth, F.concat(F.lit("not a birth date: '"), dob, F.lit("'")))
    return raw.select(
        "file", "line_no",
        strict_integer(F.col("patient_id"), "patient_id", "bigint", nullable=True).alias("patient_id"),
        texts[0], birth.alias("birth_date"), *texts[1:],
        strict_integer(F.col("weight"), "weight", "int", nullable=True).alias("weight"),
    )


def anonymous_release(patients: DataFrame, k: int = 10, widths: Sequence[int] = (5, 10, 20, 40, 80, 160)) -> DataFrame:
    """Diseases with gender and ranges of birth year and weight that fit at least ``k`` patients.

    Records are grouped by gender and by ranges of the first of ``widths``. Groups of ``k`` distinct patient_id or
    more are released; the others are grouped anew by the next width, and what is left after the last is withheld.
    A missing gender, birth date or weight is a value of its own and stays null. What is left after each width is
    checkpointed, so that the next one reads only that.
    """
    ensure_checkpoint_folder(patients.sparkSession)
    left = patients.select("patient_id", "gender", F.year("birth_date").alias("birth"), "weight", "disease")
    released = None
    for width in widths:
        start = {c: (F.floor(F.col(c) / width) * width).cast("int") for c in ("birth", "weight")}
        ranged = left.withColumns({f"{c}_from": x for c, x in start.items()})
        keys = ["gender", "birth_from", "weight_from"]
        groups = ranged.groupBy(*[F.col(c).alias(f"group_{c}") for c in keys]).agg((F.count_distinct("patient_id") >= k).alias("enough"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in keys])
        judged = ranged.join(groups, same).checkpoint()
        some = judged.where("enough").select("gender", "birth_from", (F.col("birth_from") + width - 1).alias("birth_to"),
                                             "weight_from", (F.col("weight_from") + width - 1).alias("weight_to"), "disease")
        released = some if released is None else released.unionByName(some)
        left = judged.where("not enough").select(*left.columns)
    return released


def redact_columns(df: DataFrame, cols: Sequence[str] = PROTECTED, token: str = REDACTED) -> DataFrame:
    """Replace ``cols`` by the constant ``token``, whatever they held."""
    return df.withColumns({c: F.lit(token) for c in cols})


def encrypt_columns(df: DataFrame, key: str | bytes, cols: Sequence[str] = PROTECTED) -> DataFrame:
    """Encrypt ``cols`` (empty values included) with AES/ECB/PKCS#7 under ``key`` and Base64 the result."""
    check_aes_key(key)
    return df.withColumns({c: aes_base64(F.col(c), key) for c in cols})


def redact_patient_records(lines: DataFrame) -> DataFrame:
    return redact_columns(patient_fields(lines))


def encrypt_patient_records(lines: DataFrame, key: str | bytes) -> DataFrame:
    check_aes_key(key)
    return encrypt_columns(patient_fields(lines), key)
