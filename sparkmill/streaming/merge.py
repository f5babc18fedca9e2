"""Merging batches of arriving files into a stored keyed table, idempotently.

Layout of a store folder:

``files/``       which source files have been merged, with how many lines and in which version (the merge log)
``totals/v=N/``  the whole table after version N (rewritten per merge: it has one row per key, far
                 fewer than the lines it summarizes)
``members/v=N/`` for exact distinct counts, the (key, member) pairs first seen in version N

A merge takes the lines of one batch, drops lines of files already in the log (so a repeated batch is a
no-op, while a file that comes again with another number of lines fails the merge), adds the batch's contribution to the latest totals with a full outer join, writes the next
version and only then records the batch's files. A crash before the log is written leaves an unreferenced
version that the retried merge overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkmill.operators import calls, plays


@dataclass
class KeyedStore:
    """A stored table keyed by ``keys`` whose ``sums`` add up across batches, optionally with an exact
    ``distinct`` count of members per key (``(output column, member column)``)."""

    path: str
    keys: Sequence[str]
    sums: Sequence[str]
    distinct: tuple[str, str] | None = None

    def _p(self, part: str) -> str:
        return f"{self.path.rstrip('/')}/{part}"

    def _read(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return spark.read.parquet(self._p(part))
        except AnalysisException:
            return None

    def version(self, spark: SparkSession) -> int:
        log = self._read(spark, "files")
        if log is None:
            return 0
        latest = log.agg(F.max("version")).first()[0]
        return int(latest or 0)

    def table(self, spark: SparkSession) -> DataFrame | None:
        """The table as of the latest recorded merge (``None`` before the first)."""
        v = self.version(spark)
        if v == 0:
            return None
        totals = self._read(spark, "totals").where(F.col("v") == v).drop("v")
        cols = [*self.keys, *([self.distinct[0]] if self.distinct else []), *self.sums]
        return totals.select(*cols)

    def merge(self, spark: SparkSession, lines: DataFrame,
              contribution: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge the lines of one batch; returns False for a no-op.

        ``contribution`` turns lines into ``keys`` + ``sums`` rows, and for a distinct count into ``keys``
        + member + ``sums`` rows, at any granularity. For a distinct count the batch is aggregated once to
        (key, member) level and kept in Spark's cache while both the sums and the new members are taken
        from it, so the batch's lines are parsed once.
        """
        log = self._read(spark, "files")
        fresh, files = lines, lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
        if log is not None:
            merged = log.select("file", F.col("lines").alias("merged_lines"))
            changed = files.join(merged, "file").where("lines != merged_lines").first()
            if changed:
                raise ValueError(f"{changed.file} was merged with {changed.merged_lines} lines and now has {changed.lines}")
            fresh, files = (df.join(log.select("file"), "file", "left_anti") for df in (lines, files))
        if files.isEmpty():
            return False
        version = self.version(spark)
        nxt = version + 1
        sums = [F.sum(s).alias(s) for s in self.sums]
        rows = contribution(fresh)
        cached = None
        if self.distinct:
            out_col, member = self.distinct
            cached = rows.groupBy(*self.keys, member).agg(*sums).persist(StorageLevel.MEMORY_AND_DISK)
            rows = cached
        try:
            self._write_version(spark, rows, version, nxt)
        finally:
            if cached is not None:
                cached.unpersist()
        files.withColumn("version", F.lit(nxt)).write.mode("append").parquet(self._p("files"))
        return True

    def _write_version(self, spark: SparkSession, rows: DataFrame, version: int, nxt: int) -> None:
        delta = rows.groupBy(*self.keys).agg(*[F.sum(s).alias(s) for s in self.sums])
        if self.distinct:
            out_col, member = self.distinct
            pairs = rows.select(*self.keys, member)
            seen = self._read(spark, "members")
            if seen is not None:
                seen = seen.where(F.col("v") <= version).select(*self.keys, member)
                pairs = pairs.join(seen, [*self.keys, member], "left_anti")
            pairs.write.mode("overwrite").parquet(self._p(f"members/v={nxt}"))
            new_members = (self._read(spark, "members").where(F.col("v") == nxt)
                           .groupBy(*self.keys).agg(F.count(F.lit(1)).alias(out_col)))
            delta = delta.join(new_members, list(self.keys), "full_outer")
        value_cols = [*([self.distinct[0]] if self.distinct else []), *self.sums]
        previous = self.table(spark)
        if previous is None:
            counts = [self.distinct[0]] if self.distinct else []
            merged = delta.select(*self.keys, *[
                (F.coalesce(F.col(c), F.lit(0)) if c in counts else F.col(c)).cast("bigint").alias(c)
                for c in value_cols])
        else:
            d, p = delta.alias("d"), previous.alias("p")
            merged = p.join(d, list(self.keys), "full_outer").select(
                *self.keys, *[self._add(c) for c in value_cols])
        merged.write.mode("overwrite").parquet(self._p(f"totals/v={nxt}"))

    @staticmethod
    def _add(c: str):
        left, right = F.col(f"p.{c}"), F.col(f"d.{c}")
        both = F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
        return F.when(left.isNull() & right.isNull(), F.lit(None)).otherwise(both).cast("bigint").alias(c)


def track_stats_store(path: str) -> KeyedStore:
    return KeyedStore(path, ["track_id"], ["shares", "radio_plays", "completed_plays", "radio_skips"],
                      distinct=("listeners", "user_id"))


def merge_play_batch(spark: SparkSession, store: KeyedStore, lines: DataFrame) -> bool:
    """Merge one batch of play lines into the per-track statistics table."""
    def contribution(batch: DataFrame) -> DataFrame:
        p = plays.play_records(batch)
        return p.select("track_id", "user_id", F.col("shared").cast("bigint").alias("shares"),
                        F.col("radio").cast("bigint").alias("radio_plays"),
                        (1 - F.col("skipped")).cast("bigint").alias("completed_plays"),
                        ((F.col("radio") + F.col("skipped")) == 2).cast("bigint").alias("radio_skips"))

    return store.merge(spark, lines, contribution)


def caller_minutes_store(path: str) -> KeyedStore:
    return KeyedStore(path, ["phone"], ["minutes"])


def merge_call_batch(spark: SparkSession, store: KeyedStore, lines: DataFrame) -> bool:
    """Merge one batch of call lines into the per-caller STD minutes table."""
    return store.merge(spark, lines, lambda batch: calls.std_minutes_per_caller(calls.call_records(batch)))
