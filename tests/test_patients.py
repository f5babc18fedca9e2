from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmill.functions.crypto import aes_decrypt_base64
from sparkmill.operators import patients
from sparkmill.sources.sinks import format_records
from tests.helpers import line_table, plan_text

# Made-up patient and key, for the test only.
FIXTURE = ["7|alice|1/2/1990|5550100|a@example.com|000000000|F|flu|60"]
KEY = "0123456789abcdef"


def test_redaction_fixture(spark):
    out = format_records(patients.redact_patient_records(line_table(spark, FIXTURE)), patients.PATIENT_FIELDS)
    assert out.first().value == "7,null,null,null,null,null,F,null,60"


def test_encryption_matches_known_ciphertext(spark):
    enc = patients.encrypt_patient_records(line_table(spark, FIXTURE), KEY).first()
    assert enc.name == "Hxc5VZ0d7FP4Uw3NCWE/pA=="
    assert (enc.patient_id, enc.gender, enc.weight) == ("7", "F", "60")


def test_key_length_is_checked(spark):
    with pytest.raises(ValueError):
        patients.encrypt_patient_records(line_table(spark, FIXTURE), "12345")


def test_long_value_and_empty_field_stay_in_place(spark):
    long_name = "x" * 48
    lines = line_table(spark, [f"8|{long_name}||5550101|b@example.com|000000001|M|cold|70"])
    enc = patients.encrypt_patient_records(lines, KEY)
    line = format_records(enc, patients.PATIENT_FIELDS).first().value
    assert "\n" not in line and "\r" not in line and len(line.split(",")) == 9
    back = enc.select(aes_decrypt_base64(F.col("name"), KEY).alias("n"),
                      aes_decrypt_base64(F.col("dob"), KEY).alias("d")).first()
    assert back.n == long_name and back.d == ""


def test_equal_values_encrypt_equally(spark):
    lines = line_table(spark, FIXTURE + FIXTURE)
    assert patients.encrypt_patient_records(lines, KEY).select("ssn").distinct().count() == 1


def test_deidentification_is_a_projection(spark):
    lines = line_table(spark, FIXTURE)
    assert "Exchange" not in plan_text(patients.encrypt_patient_records(lines, KEY))
    assert "Exchange" not in plan_text(patients.redact_patient_records(lines))


def test_wrong_field_count_fails(spark):
    with pytest.raises(Exception, match="nine fields"):
        patients.redact_patient_records(line_table(spark, ["7|alice|F"])).collect()


def test_typed_records(spark):
    lines = line_table(spark, FIXTURE + ["9||12/31/2001||||U||"])
    rows = patients.patient_records(lines).orderBy("line_no").collect()
    assert rows[0].birth_date == dt.date(1990, 1, 2) and rows[0].weight == 60 and rows[0].patient_id == 7
    assert rows[1].name is None and rows[1].weight is None and rows[1].birth_date == dt.date(2001, 12, 31)
