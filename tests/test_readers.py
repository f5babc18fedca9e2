"""Readers: failing on a bad line versus leaving it out, checked against plain Python parsing."""

from __future__ import annotations

import pytest

from sparkmill.sources.delimited import read_delimited, read_fixed_width, read_pairs
from tests.helpers import line_table

FIELDS = (("name", "string", False), ("age", "int", False), ("score", "double", True))
LINES = ["ann|31|2.5", "bob|x|1.0", "cid|40|", "dee|7", "eve|5|abc", "|12|3", "fay", "gus|99999999999|1",
         "hal|-3|-0.5|extra"]


def python_parse(line: str):
    """The same rules in plain Python: name present, age a 32-bit integer, score empty or a number."""
    parts = line.split("|")
    if len(parts) < 2:
        return None
    name, age = parts[0], parts[1]
    score = parts[2] if len(parts) > 2 else ""
    try:
        a = int(age)
    except ValueError:
        return None
    if not -2**31 <= a < 2**31:
        return None
    try:
        s = float(score) if score != "" else None
    except ValueError:
        return None
    return name, a, s


def test_delimited_drop_matches_python(spark):
    df = read_delimited(line_table(spark, LINES), "|", FIELDS, on_error="drop")
    got = sorted((r["name"], r["age"], r["score"]) for r in df.collect())
    want = sorted(p for p in map(python_parse, LINES) if p is not None)
    assert got == want


@pytest.mark.parametrize("bad, message", [("bob|x|1.0", "not an integer age"), ("eve|5|abc", "not a number score"),
                                          ("fay", "missing field age"), ("gus|99999999999|1", "not an integer age")])
def test_delimited_fail_names_the_field(spark, bad, message):
    with pytest.raises(Exception, match=message):
        read_delimited(line_table(spark, ["ann|31|2.5", bad]), "|", FIELDS).collect()


def test_delimited_exact_count(spark):
    lines = line_table(spark, ["a|1|2", "b|2", "c|3|4|5"])
    kept = read_delimited(lines, "|", FIELDS, exact_count=True, on_error="drop")
    assert [r["name"] for r in kept.collect()] == ["a"]
    with pytest.raises(Exception, match="expected 3 fields"):
        read_delimited(lines, "|", FIELDS, exact_count=True).collect()


def test_unknown_on_error_is_rejected(spark):
    with pytest.raises(ValueError, match="on_error"):
        read_delimited(line_table(spark, LINES), "|", FIELDS, on_error="skip")


LAYOUT = (("code", 0, 3, "trimmed"), ("reading", 4, 9, "double"))


def test_fixed_width_drop(spark):
    lines = ["AB  12.50", "CD   nope", "EF", " G   -3.0", "HIJ 1e2  "]
    df = read_fixed_width(line_table(spark, lines), LAYOUT, on_error="drop")
    got = sorted((r["code"], r["reading"]) for r in df.collect())
    want = []
    for line in lines:
        if len(line) < 9:
            continue
        try:
            want.append((line[0:3].strip(), float(line[4:9].strip())))
        except ValueError:
            pass
    assert got == sorted(want)
    with pytest.raises(Exception, match="line shorter than 9"):
        read_fixed_width(line_table(spark, ["EF"]), LAYOUT).collect()


def test_pairs_drop_leaves_out_whole_odd_lines(spark):
    lines = ["a,b,c,d", "e,f,g", ",,h,,i,", "", "j"]
    df = read_pairs(line_table(spark, lines), ",", on_error="drop")
    got = sorted((r["line_no"], r["pair_index"], r["first"], r["second"]) for r in df.collect())
    want = []
    for no, line in enumerate(lines, start=1):
        toks = [t for t in line.split(",") if t != ""]
        if len(toks) % 2:
            continue
        want += [(no, k // 2 + 1, toks[k], toks[k + 1]) for k in range(0, len(toks), 2)]
    assert got == sorted(want)
    with pytest.raises(Exception, match="odd number of tokens"):
        read_pairs(line_table(spark, ["e,f,g"]), ",").collect()


def test_call_records_drop_short_lines(spark):
    from sparkmill.operators import calls
    lines = ["100|900|2024-01-01 10:00:00|2024-01-01 10:30:00|1", "100|900|2024-01-01", "",
             "200|900|bad|2024-01-01 10:00:00|1"]
    got = calls.call_records(line_table(spark, lines), on_error="drop").collect()
    assert [(r.line_no, r.minutes) for r in sorted(got, key=lambda r: r.line_no)] == [(1, 30), (4, None)]
    with pytest.raises(Exception, match="fewer than five fields"):
        calls.call_records(line_table(spark, lines[:2])).collect()


def test_patient_records_drop_bad_lines(spark):
    from sparkmill.operators import patients
    # made-up patient lines: a good one, a bad weight, an impossible birth date, a short line, empty fields
    lines = ["1|Ann|1/2/1990|555|a@x|123|F|flu|60", "2|Bob|3/4/1980|556|b@x|124|M|cold|heavy",
             "3|Cid|2/30/1970|557|c@x|125|M|flu|70", "4|Dee|1/1/2000", "5||||||||"]
    got = patients.patient_records(line_table(spark, lines), on_error="drop").collect()
    assert sorted(r.patient_id for r in got) == [1, 5]
    empty = [r for r in got if r.patient_id == 5][0]
    assert empty.birth_date is None and empty.weight is None and empty.name is None
    with pytest.raises(Exception, match="not an integer weight"):
        patients.patient_records(line_table(spark, lines[:2])).collect()
