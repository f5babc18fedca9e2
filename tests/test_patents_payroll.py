from __future__ import annotations

import pytest

from sparkmill.operators import patents, payroll
from tests.helpers import line_table


def test_patent_fixture(spark):
    pairs = patents.patent_pairs(line_table(spark, ["p1,a", "p1,a", "p1,b,,p2,c", '"CITING","CITED"']))
    got = {r.patent: r.n for r in patents.citation_counts(pairs).collect()}
    assert got == {"p1": 3, "p2": 1, '"CITING"': 1}
    third = pairs.where("line_no = 3").orderBy("pair_index").collect()
    assert [(r.pair_index, r.patent, r.cited) for r in third] == [(1, "p1", "b"), (2, "p2", "c")]


def test_empty_line_has_no_pairs(spark):
    assert patents.patent_pairs(line_table(spark, ["", ",,"])).count() == 0


def test_dangling_piece_fails(spark):
    with pytest.raises(Exception, match="dangling"):
        patents.patent_pairs(line_table(spark, ["p3"])).collect()


PAY = ["Doe,Al,x,x,x,Salary,,1000,", "Doe,Al,x,x,x,Salary,,3000", "Roe,Bo,x,x,x,Hourly,20,,10"]


def test_pay_fixture(spark):
    pay = payroll.employee_pay(line_table(spark, PAY))
    assert [r.pay for r in pay.orderBy("line_no").collect()] == [1000.0, 3000.0, 800.0]
    avg = {r.name: r.avg_pay for r in payroll.average_pay_by_name(pay).collect()}
    assert avg == {"AlDoe": 2000.0, "BoRoe": 800.0}
    assert payroll.average_salary(pay).first().avg_salary == 1400.0


def test_payroll_records_absent_fields_are_null(spark):
    recs = payroll.payroll_records(line_table(spark, PAY)).orderBy("line_no").collect()
    assert recs[1].hours is None and recs[1].hourly_rate is None and recs[1].salary == 3000.0
    assert recs[2].salary is None and recs[2].hours == 20.0


def test_names_are_exact(spark):
    pay = payroll.employee_pay(line_table(spark, ["Doe ,Al,x,x,x,Salary,,1", "Doe,AL,x,x,x,Salary,,2"]))
    assert sorted(r.name for r in pay.collect()) == ["AL" + "Doe", "Al" + "Doe "]


def test_missing_pay_field_fails(spark):
    with pytest.raises(Exception, match="not a number"):
        payroll.employee_pay(line_table(spark, ["Roe,Bo,x,x,x,Hourly,20,,"])).collect()


def test_times_cited_counts_repeats_and_distinct_citers(spark):
    # made-up citation lines: a repeated pair, two pairs on one line, a patent cited by several
    lines = line_table(spark, ["1,9", "1,9,2,9", "3,8", "3,9,,", "2,8"])
    got = {r.cited: (r.n, r.citing_patents) for r in patents.times_cited(patents.patent_pairs(lines)).collect()}
    assert got == {"9": (4, 3), "8": (2, 2)}
