"""Removal of word sequences that an earlier document holds, by parsing every text relative to all earlier ones.

The reference is the corpus itself, indexed in blocks. Its units are phrases: stretches of a text whose windows of
WINDOW words all have the same anchor, the ANCHOR words among them with the smallest hash. Equal passages have
equal phrases but for their ends, wherever they stand, so a text and its reference meet in the block of their
anchor, and no block has to be searched for texts that share nothing with it.

A text is parsed from left to right into factors: a factor goes on while the next phrase is known from an earlier
document. Where a factor begins or ends inside a phrase, the phrase's windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, free_name, read_rows
from sparkmill.llm.words import Texts, mix, range_hashes, slices

WINDOW, ANCHOR = 13, 5
#: Windows that can have one anchor.
SPREAD = WINDOW - ANCHOR + 1
ALL = (1 << SPREAD) - 1
#: Stands for no doc_id: later than all others.
LAST_ID = (1 << 63) - 1


class Phrases:
    """The phrases of some texts: first word, number of windows, hash, hash of the anchor, and text."""

    def __init__(self, texts: Texts):
        self.words, sizes = texts.word_hashes(lower=False), np.diff(texts.word_offsets)
        left = np.repeat(texts.word_offsets[1:], sizes) - np.arange(len(self.words))
        windows = np.flatnonzero(left >= WINDOW)
        runs = range_hashes(self.words, np.arange(max(0, len(self.words) - ANCHOR + 1)), np.arange(min(ANCHOR, len(self.words) + 1), len(self.words) + 1))
        anchor = windows.copy()
        for k in range(1, SPREAD):
            anchor = np.where(runs[windows + k] < runs[anchor], windows + k, anchor)
        new = np.ones(len(windows), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)
        first = np.flatnonzero(new)
        self.windows = np.diff(np.append(first, len(windows)))
        self.starts = windows[first]
        self.codes = range_hashes(self.words, self.starts, self.starts + self.windows + WINDOW - 1)
        self.anchors = runs[anchor[first]]
        self.texts = np.searchsorted(texts.word_offsets, self.starts, side="right") - 1


def index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> a row per phrase and document. Of the documents at hand that share a phrase, only the first
    stands in the phrase's block; the others are ``known`` to repeat it and are spread over all blocks."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            phrases = Phrases(texts)
            ids = part["id"].to_numpy()[phrases.texts]
            order = np.lexsort((ids, phrases.codes))
            codes, ids, anchors = phrases.codes[order], ids[order], phrases.anchors[order]
            new, other = np.ones(len(codes), dtype=bool), np.ones(len(codes), dtype=bool)
            new[1:] = codes[1:] != codes[:-1]
            other[1:] = new[1:] | (ids[1:] != ids[:-1])
            known = ~new & other
            block = np.where(known, mix(codes + ids.view(np.uint64)), anchors)
            yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (block.view(np.int64), codes.view(np.int64), ids, known)],
                                             ["block", "phrase", "id", "known"])


def parse_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries in the order of block, phrase and id -> phrases that repeat an earlier document whole, with
    ``windows`` = ALL, and the first of each phrase that shares its anchor with others, with ``windows`` = 0."""
    last, asked = None, True  # the phrase that may go on in the next batch, and whether it was returned
    for batch in batches:
        known = batch["known"].to_numpy(zero_copy_only=False)
        anchors, phrases, ids = (batch[c].to_numpy()[~known] for c in ("block", "phrase", "id"))
        found = [(batch["phrase"].to_numpy()[known], batch["id"].to_numpy()[known], ALL)]
        if len(ids):
            if last is not None:
                anchors, phrases, ids = (np.append(a, b) for a, b in zip(last, (anchors, phrases, ids), strict=True))
            new = np.ones(len(ids), dtype=bool)
            new[1:] = (phrases[1:] != phrases[:-1]) | (anchors[1:] != anchors[:-1])
            heads = np.flatnonzero(new)
            repeats = ids > ids[heads][np.cumsum(new) - 1]
            near = anchors[heads][1:] == anchors[heads][:-1]
            contested = np.append(near, False) | np.append(False, near)
            ask = contested.copy()
            if last is not None:
                contested[0] |= asked
                ask[0] &= not asked
            last, asked = tuple(x[heads[-1]] for x in (anchors, phrases, ids)), bool(contested[-1])
            found += [(phrases[repeats], ids[repeats], ALL), (phrases[heads[ask]], ids[heads[ask]], 0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in found])) for k in (0, 1)] + [
            pa.array(np.concatenate([np.full(len(x[0]), x[2], dtype=np.int32) for x in found]))], ["phrase", "id", "windows"])


def marked(phrases: Phrases, lists: pa.ListArray) -> np.ndarray:
    """For each phrase the ``windows`` that its text's list has for it, or -1."""
    rows = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))

    def key(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return mix(codes ^ mix(texts.astype(np.uint64) + np.uint64(1)))

    keys, windows = key(rows.field("phrase").to_numpy().view(np.uint64), owner), rows.field("windows").to_numpy()
    if not len(keys):
        return np.full(len(phrases.codes), -1)
    order, mine = np.argsort(keys), key(phrases.codes, phrases.texts)
    at = order[np.minimum(np.searchsorted(keys, mine, sorter=order), len(keys) - 1)]
    return np.where(keys[at] == mine, windows[at], -1)


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, marks) -> a row per window of each marked phrase: its hash, and its place as a bit."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            phrases = Phrases(texts)
            some = np.flatnonzero(marked(phrases, part["marks"]) >= 0)
            _, once = np.unique(mix(phrases.codes[some] ^ mix(phrases.texts[some].astype(np.uint64))), return_index=True)
            some = some[once]
            which = np.repeat(some, phrases.windows[some])
            place = np.arange(len(which)) - np.repeat(np.cumsum(phrases.windows[some]) - phrases.windows[some], phrases.windows[some])
            starts = phrases.starts[which] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_hashes(phrases.words, starts, starts + WINDOW).view(np.int64)), pa.array(part["id"].to_numpy()[phrases.texts[which]]),
                 pa.array(phrases.codes[which].view(np.int64)), pa.array((1 << place).astype(np.int32))], ["window", "id", "phrase", "bit"])


def cut(batches: Iterator[pa.RecordBatch], names: list[str], text: str, marks: str) -> Iterator[pa.RecordBatch]:
    """Take out the words that the marked windows of each text cover; join the others by one space."""
    for batch in batches:
        for part, texts in slices(batch, text):
            phrases = Phrases(texts)
            windows, steps = marked(phrases, part[marks]), np.zeros(len(texts.starts) + 1, dtype=np.int64)
            for k in range(SPREAD):
                starts = phrases.starts[(windows > 0) & (windows >> k & 1 == 1) & (k < phrases.windows)] + k
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            sizes = texts.ends[kept] - texts.starts[kept] + 1
            ends = np.cumsum(sizes)
            data = np.full(ends[-1] if len(ends) else 0, 32, dtype=np.uint8)
            inside = np.ones(len(data), dtype=bool)
            inside[ends - 1] = False
            data[inside] = texts.bytes[np.flatnonzero(inside) + np.repeat(texts.starts[kept] - ends + sizes, sizes)[inside]]
            counts = np.searchsorted(kept, texts.word_offsets)
            bounds = np.append(0, ends)[counts]
            joined = [data[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            words, left = np.diff(texts.word_offsets), np.diff(counts)
            columns = [part[c] for c in part.schema.names if c not in (text, marks)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(joined, pa.binary()).cast(pa.string()), pa.array(words), pa.array(words - left)], names)


def without_known_passages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove from every whole text of ``docs`` (doc_id, text) the words of each WINDOW consecutive words that also
    stand in a document with a smaller doc_id.

    Words are split at white space and compared as they are. All windows are judged on the texts as given, so two
    passages that overlap both go. A row per input row: the columns to ``keep`` (doc_id), ``new_text`` (the words
    left, joined by one space; empty for a null or empty text), ``n_words`` and ``n_removed``. Repeats within one
    document stay, and so do those between rows that share a doc_id. A row without doc_id counts as later than all
    others and takes nothing from them.
    """
    keep, scratch = keep or ["doc_id"], Scratch(docs.sparkSession, "factors")
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    texts = docs.select(known.alias("id"), "text")
    entries = texts.mapInArrow(index_entries, "block long, phrase long, id long, known boolean")
    parsed = scratch.write("parsed", entries.repartition("block").sortWithinPartitions("block", "phrase", "id").mapInArrow(
        parse_block, "phrase long, id long, windows int"))
    mark = F.collect_list(F.struct("phrase", "windows")).alias("marks")
    windows = scratch.write("windows", texts.join(parsed.where("windows = 0").groupBy("id").agg(mark), "id").mapInArrow(
        single_windows, "window long, id long, phrase long, bit int"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ends = windows.join(first, "window").where("id > first").groupBy("phrase", "id").agg(F.bit_or("bit").alias("windows"))
    id_, marks, text = (free_name(docs, c) for c in ("id_of_row", "marks_of_row", "text_of_row"))
    lists = parsed.where("windows > 0").unionByName(ends).groupBy("id").agg(mark).toDF(id_, marks)
    none = F.array().cast("array<struct<phrase:bigint,windows:int>>")
    rows = docs.select(*keep, F.col("text").alias(text), known.alias(id_)).join(lists, id_, "left").select(
        *keep, text, F.coalesce(marks, none).alias(marks))
    zero = F.lit(0).cast("long")
    schema = docs.select(*keep, F.lit("").alias("new_text"), zero.alias("n_words"), zero.alias("n_removed")).schema
    return rows.mapInArrow(partial(cut, names=schema.names, text=text, marks=marks), schema)


def documents_without_known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and a digest of the words left."""
    found = without_known_passages(read_rows(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("new_text").cast("binary"), 256).alias("kept_sha256"))
