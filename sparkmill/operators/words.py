"""Word statistics over prose lines.

Tokens are maximal runs of characters other than space, tab, line feed, carriage return and form feed;
case, punctuation, accents and combining marks are kept and nothing is normalized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.text import tokens, utf16_length


def tokenize(lines: DataFrame, col: str = "value", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, 1-based ``position`` in its line, and ``word``."""
    return (lines.select(*keep, F.posexplode(tokens(F.col(col))).alias("_pos", "word"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "word"))


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Just the tokens, one row each (the cheapest input to counting)."""
    return lines.select(F.explode(tokens(F.col(col))).alias("word"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each token. Partial counts are combined in each task before the shuffle."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_length_histogram(lines: DataFrame, col: str = "value") -> DataFrame:
    """Token occurrences per token length in UTF-16 code units (an emoji counts 2)."""
    return (words(lines, col).groupBy(utf16_length(F.col("word")).alias("word_length"))
            .agg(F.count(F.lit(1)).alias("n")))


def frequent_words(lines: DataFrame, min_share: float = 0.00075, col: str = "value") -> DataFrame:
    """Tokens whose count is at least ``min_share`` of all token occurrences, with their counts.

    Counting is exact and pre-aggregated in each task; the total comes from the same shuffled counts (the
    exchange is reused), so the input is scanned once. Only the one-row total is broadcast.
    """
    counts = word_count(lines, col)
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.col("_total") * F.lit(min_share))
            .select("word", "n"))
