"""Linking two patient files. All patients here are made up for the test."""

from __future__ import annotations

import datetime
import random

from sparkmill.operators import linkage

SCHEMA = "patient_id bigint, name string, birth_date date, phone string, email string, ssn string, gender string, disease string, weight int"


def patients(count: int) -> list[list]:
    draw = random.Random(9)
    return [[i, draw.choice(["Oda", "Pim", "Mira", "Yael", "Kei"]) + draw.choice(["", " Imvel", " Gar"]), datetime.date(1940, 1, 1) + datetime.timedelta(draw.randrange(25_000)),
             "5550000000" if i % 2 else f"555{draw.randrange(10 ** 7):07d}", f"p{i}@example.org", f"9{draw.randrange(10 ** 8):08d}", draw.choice("FM"),
             draw.choice(["flu", "asthma", "diabetes"]), draw.randrange(40, 120)] for i in range(count)]


def test_misspelt_copies_are_linked_and_a_common_phone_is_no_proof(spark):
    first = patients(600)
    second = [[1000 + r[0], r[1][:-1], r[2], r[3], None, r[5] if r[0] % 3 else r[5][:-2] + r[5][:-3:-1], *r[6:]] for r in first[:200]]
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (first, second)]
    assert linkage.candidates(*tables).count() < 20_000  # half of all patients share one phone
    found = {(r.patient_id, r.other_id - 1000) for r in linkage.link_records(*tables).collect()}
    assert sum(a == b for a, b in found) >= 195 and sum(a != b for a, b in found) <= 5


def test_files_without_common_patients(spark):
    first, second = spark.createDataFrame(patients(20), SCHEMA), spark.createDataFrame([], SCHEMA)
    assert linkage.link_records(first, second).count() == 0
    assert linkage.link_records(second, first).count() == 0
