"""Word jobs over the ``prose_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.operators import words as ops
from sparkmill.sources.lines import read_table, read_text_lines
from sparkmill.sources.sinks import write_key_values

TABLE = "prose_lines"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count(read_table(spark, folder, TABLE))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_length_histogram(read_table(spark, folder, TABLE))


def prose_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tokenize(read_table(spark, folder, TABLE))


def frequent_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens holding at least 0.075% of all occurrences: every token at 0.1% or more is reported, none
    under 0.05%, with exact counts."""
    return ops.frequent_words(read_table(spark, folder, TABLE), min_share=0.00075)


def write_word_count(spark: SparkSession, text_path: str, out: str) -> None:
    """Count the words of plain text files and write ``word<TAB>n`` lines in byte order of the word."""
    write_key_values(ops.word_count(read_text_lines(spark, text_path)), out, "word", "n")


def write_word_length_histogram(spark: SparkSession, text_path: str, out: str) -> None:
    write_key_values(ops.word_length_histogram(read_text_lines(spark, text_path)), out, "word_length", "n")


_TOKENS = r"""
with t as (
  select file, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) word from prose_lines
)"""

WORD_COUNT_SQL = _TOKENS + " select word, count(*) n from t group by word"
FREQUENT_WORDS_APPROX_SQL = _TOKENS + """, c as (select word, count(*) n from t group by word),
s as (select sum(n) total from c)
select word, n from c, s where n >= cast(total as double) * cast(0.00075 as double)"""
WORD_LENGTH_HISTOGRAM_SQL = _TOKENS + r"""
select cast(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) as int) word_length,
       count(*) n
from t group by 1"""
PROSE_TOKENS_SQL = r"""
select file, line_no, cast(generate_subscripts(w, 1) as int) position, unnest(w) word
from (select file, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') w from prose_lines)"""
