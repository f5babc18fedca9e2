from __future__ import annotations

from pyspark.sql import functions as F

from sparkmill.operators import words
from sparkmill.plans import prose
from tests.helpers import line_table

FIXTURE = ["  to be,  To be", "", "be \U0001F600"]


def test_word_count_fixture(spark):
    got = {r.word: r.n for r in words.word_count(line_table(spark, FIXTURE)).collect()}
    assert got == {"To": 1, "be": 2, "be,": 1, "to": 1, "\U0001F600": 1}


def test_length_histogram_counts_utf16_units(spark):
    got = {r.word_length: r.n for r in words.word_length_histogram(line_table(spark, FIXTURE)).collect()}
    assert got == {2: 5, 3: 1}


def test_only_five_separators(spark):
    lines = line_table(spark, ["a\u000bb c d\te\rf\fg　h"])
    assert sorted(r.word for r in words.words(lines).collect()) == ["a\u000bb", "c d", "e", "f", "g　h"]


def test_tokens_keep_positions(spark):
    rows = words.tokenize(line_table(spark, [" x  y", "   ", "z"])).orderBy("line_no", "position").collect()
    assert [(r.line_no, r.position, r.word) for r in rows] == [(1, 1, "x"), (1, 2, "y"), (3, 1, "z")]


def test_totals_agree(spark, mid_dir):
    wc = prose.word_count(spark, mid_dir).agg(F.sum("n")).first()[0]
    hist = prose.word_length_histogram(spark, mid_dir).agg(F.sum("n")).first()[0]
    tokens = prose.prose_tokens(spark, mid_dir).count()
    assert wc == hist == tokens


def test_frequent_words_bounds(spark, mid_dir):
    counts = {r.word: r.n for r in prose.word_count(spark, mid_dir).collect()}
    total = sum(counts.values())
    got = {r.word: r.n for r in prose.frequent_words_approx(spark, mid_dir).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.0001 * total


def test_sorted_text_output(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    spark.createDataFrame([("b a Z",), ("10 9 a",)], "value string").coalesce(1).write.text(src)
    out = f"{scratch_dir}/out"
    prose.write_word_count(spark, src, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["10\t1", "9\t1", "Z\t1", "a\t2", "b\t1"]
