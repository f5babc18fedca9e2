"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find grouping."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.components import group_links
from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.words import STEP, mix, shingle_sets, slices

SIGNATURE = 256
RANKS = np.arange(1, SIGNATURE + 1, dtype=np.uint64) * STEP
DENSE_CELLS = 1 << 22


def super_minhash(values: np.ndarray, owner: np.ndarray, owners: int, size: int = SIGNATURE) -> np.ndarray:
    """Signatures (owners x size) of the sets whose distinct element hashes are ``values``.

    Every element walks through its own random permutation of the slots; in step j it offers its slot the
    rank j followed by random bits, and each slot keeps the smallest offer. A set stops as soon as no later
    step could lower any slot, so large sets need two or three steps. Two sets agree in a slot with the
    probability of their Jaccard similarity, at a lower variance than with independent hashes.
    """
    found = np.full(owners * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    table = found.reshape(owners, size)
    last = np.full(owners, size, dtype=np.uint64)
    swaps: list[np.ndarray] = []
    dense: np.ndarray | None = None
    for step in range(size):
        draw = mix(values + RANKS[step])
        pick = step + ((draw & np.uint64(0xFFFF)) * np.uint64(size - step) >> np.uint64(16)).astype(np.int64)
        if dense is None and len(values) * size <= DENSE_CELLS:
            dense = np.tile(np.arange(size, dtype=np.int16), (len(values), 1))
            rows = np.arange(len(values))
            for k, earlier in enumerate(swaps):
                dense[rows, k], dense[rows, earlier] = dense[rows, earlier], dense[rows, k].copy()
        if dense is not None:
            rows = np.arange(len(values))
            slot = dense[rows, pick].astype(np.int64)
            dense[rows, pick] = dense[:, step]
        else:
            slot = pick.copy()
            for k in range(step - 1, -1, -1):
                slot[slot == swaps[k]] = k
            swaps.append(pick)
        np.minimum.at(found, owner * size + slot, np.uint64(step) << np.uint64(48) | draw >> np.uint64(16))
        alive = np.flatnonzero(last > step)
        last[alive] = table[alive].max(axis=1) >> np.uint64(48)
        going = last[owner] > step
        if not going.any():
            break
        if going.mean() < 0.75:
            values, owner = values[going], owner[going]
            swaps = [x[going] for x in swaps]
            dense = None if dense is None else dense[going]
    return table


def band_rows(similarity: float, size: int = SIGNATURE) -> int:
    """The most signature slots per band at which a pair of that similarity shares no band in 1 of 10,000 cases."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity ** r) ** (size // r) <= 1e-4)


def sketch(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> doc_id, number of shingles, 128 bits that name the set, and a hash per band."""
    bands = SIGNATURE // rows
    marks = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
    for batch in batches:
        for part, texts in slices(batch, "text"):
            sets = shingle_sets(texts, words)
            sizes = np.array([len(x) for x in sets], dtype=np.int64)
            values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            table = super_minhash(values, owner, len(sets))[:, :bands * rows].reshape(-1, bands, rows)
            hashes = mix((table * marks).sum(axis=2, dtype=np.uint64)).view(np.int64)
            names = []
            for seed in (1, 2):
                sums = np.concatenate([[0], np.cumsum(mix(values + np.uint64(seed)), dtype=np.uint64)]).astype(np.uint64)
                ends = np.cumsum(sizes)
                names.append((sums[ends] - sums[ends - sizes]).view(np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, bands, dtype=np.int32), hashes.ravel())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), *map(pa.array, names), lists],
                                             ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            sets = shingle_sets(texts, words)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    right = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "b").join(right, "a").withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common")))
            .select("a", "b"))


def within_open_bands(members: DataFrame) -> DataFrame:
    """The members of bands that hold documents not connected so far."""
    bands = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(bands.select("band"), "band", "left_semi")


def still_compared(sets: DataFrame, state: DataFrame, near: DataFrame) -> DataFrame:
    """The sets of documents that are in a band or a pair, so that later rounds do not move all the others."""
    docs = state.select("doc").union(near.select("a")).union(near.select("b")).distinct()
    return sets.join(docs.withColumnRenamed("doc", "doc_id"), "doc_id", "left_semi")


def differences(rest: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """(hub, doc, root, n, delta): the shingles that only one of a hub and a member of its bands has."""
    near = rest.join(hubs.select("band", F.col("hub.doc").alias("hub")), "band").select("hub", "doc", "root", "n").distinct()
    return (near.join(sets.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("own")), "doc")
            .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
            .select("hub", "doc", "root", "n", F.concat(F.array_except("own", "of_hub"), F.array_except("of_hub", "own"))
                    .alias("delta")))


def narrow_bands(deltas: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare at once, and new bands (band, doc, n, root) in which all other possible links meet.

    With ``excess`` = (100 + percent) * |delta| - (100 - percent) * n, two members are linked exactly if their
    excesses add up to at most 2 * (100 + percent) times the number of shingles that their deltas share. If the
    sum is not positive, both are linked with the member of the smallest excess: these are the pairs. Otherwise
    the deltas share at least ``need`` shingles, so that their rarest |delta| - need + 1 have one in common.
    """
    more, less = 100 + percent, 100 - percent
    deltas = deltas.withColumn("size", F.size("delta")).withColumn("excess", F.expr(f"{more} * size - {less} * n"))
    by_root = deltas.groupBy("hub", "root").agg(F.min(F.struct("excess", "root", "doc")).alias("best"))
    lowest = by_root.groupBy("hub").agg(F.min("best").alias("low"))
    lowest = (by_root.join(lowest, "hub").where("root <> low.root").groupBy("hub")
              .agg(F.first("low").alias("low"), F.min("best.excess").alias("next")))
    open_ = deltas.join(lowest, "hub")
    pairs = open_.where("root <> low.root and excess + low.excess <= 0").select(
        F.least("doc", "low.doc").alias("a"), F.greatest("doc", "low.doc").alias("b"))
    need = (f"greatest(1, ceil((excess + if(root = low.root, next, low.excess)) / {2 * more}), "
            f"ceil(size - {less} * n / {percent}))")
    parts = (open_.withColumn("take", F.expr(f"cast(size - {need} + 1 as int)")).where("take > 0")
             .select("hub", "doc", "root", "n", "take", F.explode("delta").alias("shingle"))
             .withColumn("band", F.xxhash64("hub", "shingle")))  # one key, so that a hub's rows do not stay together
    times = parts.groupBy("band").agg(F.count("*").alias("times"))
    rarest = (parts.join(times, "band").groupBy("hub", "doc", "root", "n", "take")
              .agg(F.sort_array(F.collect_list(F.struct("times", "band"))).alias("ordered"))
              .select("doc", "root", "n", F.explode(F.expr("slice(ordered, 1, take)")).alias("x")))
    return pairs, rarest.where("x.times > 1").select("x.band", "doc", "n", "root")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id, text) whose word shingles overlap by at least ``percent`` of their union.

    Returns a row per doc_id: ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links,
    itself included) and ``kept`` (whether it is that document). Null and blank texts have no shingles and
    link with nothing. Rows that repeat a doc_id count as one document linked as any of its texts is; rows
    without a doc_id are left out.

    Equal sets are grouped first and stand for one document from then on. In a band that many share, members
    are compared with one hub. Those that are still not connected meet again only where they differ from the hub
    in the same rare shingles (``narrow_bands``). There they are compared with further hubs, sixteen times as
    many in each round, until every pair is compared or connected.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = band_rows(percent / 100)
    sketches = scratch.write("sketches", docs.mapInArrow(
        partial(sketch, words=words, rows=rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    filled = sketches.where("n_shingles > 0")
    distinct = scratch.write("distinct", filled.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))

    member = distinct.select("first", "n", F.posexplode("bands").alias("i", "hash")).select(
        F.col("first").alias("doc"), "n", F.xxhash64("i", "hash").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = scratch.write("members-0", member.join(shared, "band"))
    sets = scratch.write("sets", docs.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
                         .dropDuplicates(["doc_id"])  # while rows still lie by doc_id
                         .mapInArrow(partial(full_sets, words=words), "doc_id long, shingles array<long>"))
    links, roots, step = spark.createDataFrame([], "a long, b long"), None, 0
    near, state = links, members.withColumn("root", F.col("doc"))
    while True:
        hubs = (state.withColumn("lot", F.pmod(F.xxhash64("doc"), F.lit(16 ** max(0, step - 1))))
                .groupBy("band", "lot").agg(F.min(F.struct("doc", "n", "root")).alias("hub"))
                .select("band", "hub"))
        pairs = (state.join(hubs, "band").where("root <> hub.root and 100 * least(n, hub.n) >= "
                                                f"{percent} * greatest(n, hub.n)")
                 .select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b")))
        found = scratch.write(f"links-{step}", confirmed(pairs.unionByName(near).distinct(), sets, percent))
        if roots is None or not found.isEmpty():
            links = links.unionByName(found)
            roots = group_links(links, scratch, f"groups-{step}")
        rest = (state.drop("root").join(hubs.select("band", F.col("hub.doc").alias("doc")), ["band", "doc"], "left_anti")
                .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
                .withColumn("root", F.coalesce("root", "doc")))
        near = links.limit(0)
        if step == 0:
            deltas = scratch.write("deltas", differences(within_open_bands(rest), hubs, sets))
            near, rest = narrow_bands(deltas, percent)
            near, rest = scratch.write("near", near), scratch.write("narrow", rest)
        step += 1
        state = scratch.write(f"members-{step}", within_open_bands(rest))
        if state.isEmpty() and near.isEmpty():
            break
        if step == 1:
            sets = scratch.write("open-sets", still_compared(sets, state, near))

    named = distinct.select("set_a", "set_b", "first").join(roots.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("set_a", "set_b", F.coalesce("root", "first").alias("root"))
    grouped = sketches.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("root"))
    return (grouped.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("root").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, that ``near_duplicates`` keeps, each doc_id once; those without a
    doc_id all stay."""
    kept = near_duplicates(docs, words, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85% of their three-word shingles in common."""
    return near_duplicates(read_rows(spark, folder, "documents"), words=3, percent=85)
