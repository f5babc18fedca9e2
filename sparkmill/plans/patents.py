"""Patent jobs over the ``patent_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.operators import patents as ops
from sparkmill.sources.lines import read_table
from sparkmill.sources.sinks import write_key_values

TABLE = "patent_lines"


def patent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.patent_pairs(read_table(spark, folder, TABLE))


def patent_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.citation_counts(patent_pairs(spark, folder))


def patent_times_cited(spark: SparkSession, folder: str) -> DataFrame:
    """How often each patent is cited, and by how many distinct patents."""
    return ops.times_cited(patent_pairs(spark, folder))


def patent_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Patents ranked by influence: a citation counts for more when the citing patent is itself influential."""
    return ops.influence(patent_pairs(spark, folder))


def write_patent_citation_counts(spark: SparkSession, folder: str, out: str) -> None:
    write_key_values(patent_citation_counts(spark, folder), out, "patent", "n")


_PIECES = """
with p as (
  select file, line_no, list_filter(string_split(value, ','), lambda x: x <> '') t from patent_lines
), q as (
  select file, line_no, t, unnest(range(1, len(t) + 1, 2)) i from p
)"""
PATENT_PAIRS_SQL = _PIECES + """
select file, line_no, cast((i + 1) / 2 as int) pair_index, t[i] patent, t[i + 1] cited from q"""
PATENT_CITATION_COUNTS_SQL = _PIECES + " select t[i] patent, count(*) n from q group by 1"
PATENT_TIMES_CITED_SQL = _PIECES + """
select t[i + 1] cited, count(*) n, count(distinct t[i]) citing_patents from q group by 1"""
