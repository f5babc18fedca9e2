"""Patent citation pairs: lines of ``citing,cited`` pieces, any number of pairs per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.fields import split_fields
from sparkmill.session import ensure_checkpoint_folder
from sparkmill.sources.delimited import read_pairs


def is_readable_citation(value: Column) -> Column:
    """Whether every piece of the line has a partner."""
    return F.size(F.filter(split_fields(value, ","), lambda piece: piece != "")) % 2 == 0


def patent_pairs(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """One row per (patent, cited) pair with its 1-based ``pair_index`` in the line. Pieces are kept
    exactly as written, header lines pair like data, and a dangling piece fails the job (or with
    ``on_error="drop"`` its line is left out)."""
    return (read_pairs(lines, ",", on_error=on_error)
            .select("file", "line_no", "pair_index", F.col("first").alias("patent"),
                    F.col("second").alias("cited")))


def citation_counts(pairs: DataFrame) -> DataFrame:
    """Pairs started by each citing patent, repeats counted."""
    return pairs.groupBy("patent").agg(F.count(F.lit(1)).alias("n"))


def times_cited(pairs: DataFrame) -> DataFrame:
    """For each cited patent: ``n``, the pairs that cite it (repeats counted), and ``citing_patents``, the
    distinct patents citing it. The distinct count is planned as an aggregation keyed by (cited, citing)
    first, so a patent cited by a large share of all pairs is still spread over many tasks."""
    return pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct("patent").alias("citing_patents"))


def influence(pairs: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``(patent, rank)``: the share of a reader's time on each patent, who follows a citation at random with
    probability ``damping`` and else, or where a patent cites none, goes to any patent. Ranks sum to 1.

    Repeated pairs count once; pairs with a piece other than digits are left out. A rank is proportional to the
    weight of all citation paths that end at the patent, so each pass extends the paths by one citation and adds
    what they bring. It ends when no patent gains more than half the ``tolerance``: what later passes would add is
    then below that share of each weight. Patents that nobody cites need no rows in a pass. Every pass is
    checkpointed; the session needs a checkpoint folder.
    """
    ensure_checkpoint_folder(pairs.sparkSession)
    digits = r"^[0-9]+\z"
    links = pairs.where(F.col("patent").rlike(digits) & F.col("cited").rlike(digits)).select("patent", "cited").distinct()
    cites = links.groupBy("patent").agg((F.lit(damping) / F.count("*")).alias("part"))
    links = links.join(cites, "patent").checkpoint()
    patents = links.select("patent").union(links.select("cited")).distinct().withColumn("gain", F.lit(1.0))
    gain = links.groupBy(F.col("cited").alias("patent")).agg(F.sum("part").alias("gain")).checkpoint()
    weights = patents.unionByName(gain)
    while (gain.agg(F.max("gain")).first()[0] or 0.0) > tolerance / 2:
        gain = (links.join(gain, "patent").groupBy("cited").agg(F.sum(F.col("part") * F.col("gain")).alias("gain"))
                .withColumnRenamed("cited", "patent").checkpoint())
        weights = weights.unionByName(gain)
    weights = weights.groupBy("patent").agg(F.sum("gain").alias("weight")).checkpoint()
    total = weights.agg(F.sum("weight").alias("total"))
    return weights.join(F.broadcast(total)).select("patent", (F.col("weight") / F.col("total")).alias("rank"))
