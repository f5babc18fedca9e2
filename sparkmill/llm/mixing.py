"""Mixing of document sources to target shares by pivotal dependent rounding of copy counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, free_name, read_rows

WORD = r"[^\x20\x09-\x0D]+"
LOT = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """A row per source of (source, size): its documents, size and target.

    Sources in code point order, null last, weigh ``weights`` in turn and share the size of all. A target
    stops at ``most`` times its source's size and the others share the excess by weight. That is: each gets
    the same level times its weight or its limit, whichever is less. The level is the highest that a source can
    bear when all with lower limits for their weight stop at them. The windows see one row per source.
    """
    limit, weight = F.col("source_size") * most, F.col("weight")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    every = Window.partitionBy()
    earlier = Window.orderBy(limit / weight, F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    sources = sources.withColumn("level", level).withColumn("level", F.when(F.col("level") * weight <= limit, F.col("level")))
    level = F.max("level").over(every)
    return sources.select("source", "documents", "source_size",
                          F.least(F.coalesce(level * weight, limit), limit).cast("double").alias("target"))


def duel(state: Column, item: Column) -> Column:
    """Let the open document of ``state`` and the next one trade words until either has a whole copy or none.

    ``part`` is the fraction of a further copy that a document is due. What one gains in words the other
    loses; the direction is drawn so that each document's expected part stays as it was.
    """
    held = state["open"]
    up, down = (1 - held["part"]) * held["size"], held["part"] * held["size"]
    item_up, item_down = (1 - item["part"]) * item["size"], item["part"] * item["size"]
    gain, loss = F.least(up, item_down), F.least(down, item_up)
    gains = item["draw"] * (gain + loss) < loss
    held_part = F.when(gains, F.when(up <= item_down, 1.0).otherwise(held["part"] + gain / held["size"])).otherwise(
        F.when(down <= item_up, 0.0).otherwise(held["part"] - loss / held["size"]))
    item_part = F.when(gains, F.when(item_down <= up, 0.0).otherwise(item["part"] - gain / item["size"])).otherwise(
        F.when(item_up <= down, 1.0).otherwise(item["part"] + loss / item["size"]))
    settled = F.when(gains, up <= item_down).otherwise(down <= item_up)
    held, item = held.withField("part", held_part), item.withField("part", item_part)
    return F.struct(F.when(settled, item).otherwise(held).alias("open"),
                    F.concat(state["done"], F.array(F.when(settled, held).otherwise(item))).alias("done"))


def settle(rows: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Round every document's ``part`` to 0 or 1 so that each source keeps its words but for one document's.

    Duels run within lots of about 64; each lot's one open document goes on to the next level, until a source
    has one left, which is rounded to the nearer side.
    """
    kept = ["source", "source_size", "target", "whole"]
    open_ones = rows.groupBy("source").agg(F.ceil(F.count("*") / LOT).alias("lots")).withColumnRenamed("source", "of")
    still = rows.join(open_ones, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    lots, level, settled = open_ones.agg(F.max("lots")).first()[0] or 0, 0, []
    while lots:
        draw = F.xxhash64("doc_id", "version", F.lit(level))
        chance = F.pmod(F.xxhash64(draw), F.lit(1 << 30)) / (1 << 30)
        item = F.struct("size", "doc_id", "version", "part", chance.alias("draw"))
        items = still.groupBy(*kept, "lots", F.pmod(draw, "lots").alias("lot")).agg(
            F.reverse(F.array_sort(F.collect_list(item))).alias("items"))
        others = F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0)))
        none = F.filter(F.slice("items", 1, 1), lambda x: F.lit(False))
        played = scratch.write(f"{name}-{level}", items.withColumn("items", F.aggregate(
            others, F.struct(F.element_at("items", 1).alias("open"), none.alias("done")), duel)))
        settled.append(played.select(*kept, F.explode("items.done").alias("x")).select(*kept, "x.*").drop("draw"))
        still = played.select(*kept, F.ceil(F.col("lots") / LOT).alias("lots"), "items.open.*").drop("draw")
        lots, level = 0 if lots == 1 else -(-lots // LOT), level + 1
    rounded = still.drop("lots").withColumn("part", F.round("part"))
    for some in settled:
        rounded = rounded.unionByName(some)
    return rounded


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Decide how many copies of each document (doc_id, source, text) a mix takes, by DataFrame functions alone.

    A row per document: ``size`` in words (null text: 0), its source's ``source_size`` and ``target`` (see
    ``source_targets``), ``copies``, and ``taken`` = copies * size. Every document of a source is due the same
    number of copies, at most ``most``, and the fraction is rounded up or down by ``settle``: first for
    documents above their source's mean size, then for the others, which also make up for the words by which
    the first missed their due. Draws depend on the document and the level alone: reruns agree. Rows that
    repeat a doc_id or have none count as documents of their own.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.write("sizes", docs.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("version")))
    targets = scratch.write("targets", source_targets(sized, weights, most))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(due)).withColumn("part", due - F.floor(due)))
    large = F.col("size") * F.col("documents") > F.col("source_size")
    fixed = (F.col("part") == 0) | (F.col("size") == 0)
    first = settle(rows.where(~fixed & large).drop("documents"), scratch, "large")
    due_part = F.col("target") / F.col("source_size") - F.col("whole")
    missed = first.groupBy("source").agg(F.sum((due_part - F.col("part")) * F.col("size")).alias("missed"))
    small = rows.where(~fixed & ~large).drop("documents")
    words = small.groupBy("source").agg(F.sum("size").alias("words"))
    shift = words.join(missed.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", (F.col("missed") / F.col("words")).alias("shift"))
    small = small.join(shift, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") + F.coalesce("shift", F.lit(0.0))))).drop("of", "shift")
    mixed = (first.unionByName(settle(small, scratch, "small"))
             .unionByName(rows.where(fixed).drop("documents").withColumn("part", F.lit(0.0))))
    return mixed.withColumn("copies", F.col("whole") + F.col("part").cast("long")).select(
        "doc_id", "source", "version", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` says, with all its columns."""
    names = [free_name(docs, c) for c in ("id_of_row", "source_of_row", "version_of_row", "copies_of_row")]
    version = free_name(docs, "version")
    copies = (mix_sources(docs, weights, most).groupBy("doc_id", "source", "version").agg(F.sum("copies").cast("int"))
              .toDF(*names).where(F.col(names[3]) > 0))
    once = docs.withColumn(version, F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).dropDuplicates(["doc_id", "source", version])
    same = (once["doc_id"].cast("long").eqNullSafe(copies[names[0]]) & once["source"].eqNullSafe(copies[names[1]])
            & (once[version] == copies[names[2]]))
    return once.join(copies, same).withColumn(names[3], F.explode(F.sequence(F.lit(1), names[3]))).drop(*names, version)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes of each, sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_rows(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
