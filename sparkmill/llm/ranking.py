"""Ranked search for the documents that share the most telling words with each of a set of texts.

Each task turns its documents' terms into posting lists and takes an item's terms one after the other, the rarest
first. A term adds to the accumulators of the documents that hold it. Once the terms still to come cannot lift a
new document to the k-th best partial score, accumulators are only completed, not created. The best of all tasks
are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.words import slices

#: Terms are runs of ASCII letters and digits and of all bytes beyond ASCII.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Documents keep only terms whose bucket an item uses: a table of this size, however many terms the items have.
BUCKETS = 1 << 20
#: Terms of all items in a block, about.
ENTRIES = 1 << 18
COUNTS = "row long, id long, size long, terms array<struct<term:long,times:long>>"


def count_terms(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(row, id, text) -> how many terms each text has, and how often each of the wanted ones occurs in it."""
    buckets = None if wanted is None else np.unpackbits(wanted).astype(bool)
    for batch in batches:
        for part, texts in slices(batch, "text", BREAKS):
            terms, sizes = texts.word_hashes(), np.diff(texts.word_offsets)
            owner = np.repeat(np.arange(len(texts)), sizes)
            if buckets is not None:
                some = buckets[(terms & np.uint64(BUCKETS - 1)).astype(np.int64)]
                terms, owner = terms[some], owner[some]
            order = np.lexsort((terms, owner))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), dtype=bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            counted = pa.StructArray.from_arrays([pa.array(terms[first].view(np.int64)), pa.array(np.diff(np.append(first, len(terms))))],
                                                 ["term", "times"])
            offsets = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["row"], part["id"], pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(offsets, counted)],
                                             ["row", "id", "size", "terms"])


def counted(rows: DataFrame, id_column: str, wanted: np.ndarray | None = None) -> DataFrame:
    return rows.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), "text").mapInArrow(
        partial(count_terms, wanted=wanted), COUNTS)


def used_buckets(asked: DataFrame) -> np.ndarray:
    """One bit per bucket that holds a term of an item; at most BUCKETS numbers reach the driver."""
    found = asked.select((F.col("term").bitwiseAND(F.lit(BUCKETS - 1))).cast("int").alias("bucket")).distinct().toArrow()
    buckets = np.zeros(BUCKETS, dtype=bool)
    buckets[found["bucket"].to_numpy()] = True
    return np.packbits(buckets)


@dataclass
class Asked:
    """Some items' terms: ``items`` in order, where the terms of each begin and end, and each term's weight. An
    item's terms stand from the rarest to the most frequent."""

    items: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class PostingLists:
    """The terms of one batch of documents turned around: for each term its documents and what it gains them."""

    def __init__(self, batch: pa.RecordBatch, documents: int, words: int):
        rows, counted = batch["terms"], batch["terms"].flatten()
        length = 25 + 75 * batch["size"].to_numpy() * documents // max(1, words)
        owners = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
        terms, times = (counted.field(c).to_numpy() for c in ("term", "times"))
        order = np.argsort(terms, kind="stable")
        self.documents, self.owners, times = len(rows), owners[order], times[order]
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * length[self.owners])
        self.terms, self.begins = np.unique(terms[order], return_index=True)
        self.most = np.maximum.reduceat(self.gains, self.begins) if len(self.begins) else self.gains
        self.begins = np.append(self.begins, len(order))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each term's list begins and ends, and its largest gain; an absent term has an empty list."""
        if not len(self.terms):
            return (np.zeros(len(terms), dtype=np.int64),) * 3
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        return self.begins[at], np.where(held, self.begins[at + 1], self.begins[at]), np.where(held, self.most[at], 0)


def leaders(terms: np.ndarray, weights: np.ndarray, lists: PostingLists, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of one batch that may be among the k best for an item, with their scores.

    Terms are taken from the rarest on. As soon as all that are left could not lift a new document to the k-th
    best partial score, no further documents come in, and the terms left only complete those that are in.
    """
    scores = np.zeros(lists.documents, dtype=np.int64)
    begins, ends, most = lists.find(terms)
    rest = np.append(np.cumsum((weights * most)[::-1])[::-1], 0)
    growing = True
    for i in np.flatnonzero(ends > begins):
        if growing and lists.documents > k:
            growing = rest[i] >= np.partition(scores, -k)[-k]
        owners, gains = lists.owners[begins[i]:ends[i]], lists.gains[begins[i]:ends[i]]
        if not growing:
            known = scores[owners] > 0
            owners, gains = owners[known], gains[known]
        scores[owners] += weights[i] * gains
    found = np.flatnonzero(scores > 0)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found, scores[found]


def search(batches: Iterator[pa.RecordBatch], shared: Broadcast, k: int, documents: int, words: int) -> Iterator[pa.RecordBatch]:
    """Counted documents -> for each item and batch the documents that may be among the k best."""
    asked: Asked = shared.value
    for batch in batches:
        lists, found = PostingLists(batch, documents, words), []
        for item, begin, end in zip(asked.items, asked.bounds[:-1], asked.bounds[1:], strict=True):
            some, scores = leaders(asked.terms[begin:end], asked.weights[begin:end], lists, k)
            found.append((np.full(len(some), item), some, scores))
        items, some, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(items), batch["row"].take(pa.array(some)), batch["id"].take(pa.array(some)), pa.array(scores)],
                                         ["item", "row", "doc_id", "score"])


def weighted_terms(asked: DataFrame, rows: DataFrame, documents: int) -> DataFrame:
    """(item, term, repeats) -> the terms that documents hold, how many do, and what a unit of gain counts for the item."""
    held = rows.select(F.explode("terms.term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return asked.join(held, "term").select("item", "term", "df", (weight * F.col("repeats")).alias("weight")).where("weight > 0")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text), from rank 1 on.

    A term counts by its rarity (``weighted_terms``) and by how often it occurs in a document for the document's
    length (``PostingLists.gains``); all scores are whole numbers. Scores of 0 are left out; of equal scores the
    smaller doc_id comes first. Texts are cut into terms whole; a null or empty one has none and is found by no
    item. Rows that repeat a doc_id count as documents of their own, items that repeat item_id and text as one.

    Tasks search their documents for blocks of items with about ENTRIES terms in all, so what is sent to them
    has the same size for any number of items.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "ranking")
    items = scratch.write("items", counted(items.select("item_id", "text").distinct(), "item_id"))
    asked = scratch.write("asked", items.select(F.col("row").alias("item"), F.explode("terms").alias("x")).select(
        "item", "x.term", F.col("x.times").alias("repeats")))
    rows = scratch.write("documents", counted(docs, "doc_id", used_buckets(asked)))
    documents, words = rows.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    terms = scratch.write("terms", weighted_terms(asked, rows, documents))
    blocks, found = 1 + terms.count() // ENTRIES, spark.createDataFrame([], "item long, row long, doc_id long, score long")
    for number in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow().sort_by(
            [("item", "ascending"), ("df", "ascending"), ("term", "ascending")])
        if not block.num_rows:
            continue
        names, begins = np.unique(block["item"].to_numpy(), return_index=True)
        shared = spark.sparkContext.broadcast(Asked(names, np.append(begins, block.num_rows), block["term"].to_numpy(), block["weight"].to_numpy()))
        found = found.unionByName(rows.where("size > 0").mapInArrow(
            partial(search, shared=shared, k=k, documents=documents, words=words), found.schema))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(
        items.select(F.col("row").alias("item"), F.col("id").alias("item_id")), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find out whether benchmarks leaked into the corpus."""
    return rank_documents(read_rows(spark, folder, "documents"), read_rows(spark, folder, "benchmark"))
