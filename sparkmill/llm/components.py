"""Union-find grouping of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch


def group_links(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``links`` (a, b) -> (node, root): every linked node with the smallest node it is connected to.

    Each pass hooks every node's neighbours to the smallest of them, first the larger neighbours, then the
    smaller ones, which shortens paths as union-find does; it ends when a pass changes nothing. Nodes whose
    neighbours are many are only ever aggregated or joined, never gathered.
    """
    stars = scratch.write(f"{name}-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct())
    before, step = None, 0
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        stars = scratch.write(f"{name}-{step}", smaller.select("x.*").where("a <> b").distinct())
        scratch.drop(f"{name}-{step - 1}")
