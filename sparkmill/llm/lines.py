"""Removal of lines that stand elsewhere already, three or more in a row, and on request of passages inside lines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, free_name, read_rows
from sparkmill.llm.words import Texts, mix, range_hashes, slices

WINDOW = 3
#: Words of a marked run, and how many neighbouring runs have a marked one among them at least.
RUN, SPREAD = 15, 13
#: Any passage of so many words holds a marked run.
LEAST = RUN + SPREAD - 1
NO_ID = -(1 << 63)

def marked_runs(texts: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs of RUN words whose hash is the smallest among SPREAD neighbouring runs.

    Which runs are marked depends on the words alone, so a passage has the same marks wherever it stands. Among
    equal runs the place in the text decides; they have one hash, so it does not matter which is marked.
    """
    sizes = np.diff(texts.word_offsets)
    place = np.arange(len(hashes)) - np.repeat(texts.word_offsets[:-1], sizes)
    at = np.flatnonzero(np.repeat(sizes, sizes) - place >= LEAST)
    if not len(at):
        return at, np.zeros(0, dtype=np.uint64)
    codes = range_hashes(hashes, np.arange(len(hashes) - RUN + 1), np.arange(RUN, len(hashes) + 1))
    ties, best = mix(place.astype(np.uint64)), at.copy()
    for k in range(1, SPREAD):
        new, old = codes[at + k], codes[best]
        best = np.where((new < old) | (new == old) & (ties[at + k] < ties[best]), at + k, best)
    marked = np.zeros(len(codes), dtype=bool)
    marked[best] = True
    starts = np.flatnonzero(marked)
    return starts, codes[starts]


def line_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bounds, as words, of the lines that have words, and which of them begin three lines of one text."""
    breaks = np.append(0, np.cumsum(texts.bytes == 10))[texts.starts]
    new = np.ones(len(breaks), dtype=bool)
    new[1:] = breaks[1:] != breaks[:-1]
    new[texts.word_offsets[:-1][np.diff(texts.word_offsets) > 0]] = True
    bounds = np.append(np.flatnonzero(new), len(breaks))
    owner = np.searchsorted(texts.word_offsets, bounds[:-1], side="right")
    return bounds, np.flatnonzero(owner[:-WINDOW + 1] == owner[WINDOW - 1:])


def windows(batches: Iterator[pa.RecordBatch], inside: bool) -> Iterator[pa.RecordBatch]:
    """(id, version, text) -> a row per three lines and, with ``inside``, per marked run: their hash, the id, and
    version + twice the first word's number, plus one for lines."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            hashes = texts.word_hashes(lower=False)
            runs, codes = marked_runs(texts, hashes) if inside else (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))
            bounds, first = line_windows(texts)
            each, joined = range_hashes(hashes, bounds[:-1], bounds[1:]), np.zeros(len(first), dtype=np.uint64)
            for k in range(WINDOW):
                joined = mix(joined + each[first + k])
            starts, codes = np.concatenate([runs, bounds[first]]), np.concatenate([codes, joined])
            owner = np.searchsorted(texts.word_offsets, starts, side="right") - 1
            lines = 2 * (starts - texts.word_offsets[owner]) + (np.arange(len(starts)) >= len(runs))
            ids, versions = (part[c].to_numpy()[owner] for c in ("id", "version"))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(ids), pa.array(versions + lines)],
                                             ["code", "id", "line"])


def around(words: np.ndarray, begin: int, end: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The words before and after the run at ``start`` in the text from ``begin`` to ``end``, nearest first, as
    far as a passage can go on without another marked run."""
    return words[max(begin, start - SPREAD):start][::-1], words[start + RUN:min(end, start + RUN + SPREAD)]


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, asked) -> the hashes of the words around each run asked for, by the run's hash."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            words, rows = texts.word_hashes(lower=False), []
            for begin, end, asked in zip(texts.word_offsets[:-1], texts.word_offsets[1:], part["asked"].to_pylist(), strict=True):
                rows += [(x["code"], *(w.tobytes() for w in around(words, begin, end, begin + x["at"]))) for x in asked]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                             ["code", "before", "after"])


def alike(ours: np.ndarray, theirs: bytes) -> int:
    """How many words agree from the first on."""
    other = np.frombuffer(theirs, dtype=np.uint64)
    size = min(len(ours), len(other))
    return int(np.append(ours[:size] != other[:size], True).argmax())


def repeated_words(texts: Texts, found: pa.Array) -> np.ndarray:
    """Which words the repeated runs and lines cover, each run stretched as far as the words around it agree."""
    words, (bounds, _) = texts.word_hashes(lower=False), line_windows(texts)
    owner, rows = np.repeat(np.arange(len(texts)), np.diff(found.offsets.to_numpy())), found.flatten()
    line, own = (rows.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("line", "own"))
    begin = texts.word_offsets[owner]

    def ends(starts: np.ndarray) -> np.ndarray:
        lines = np.minimum(np.searchsorted(bounds, starts) + WINDOW, len(bounds) - 1)
        return np.where(line % 2 == 1, bounds[lines], starts + RUN)

    first = begin + line // 2
    last = ends(first)
    before, after = rows.field("before"), rows.field("after")
    for i in np.flatnonzero(before.is_valid().to_numpy(zero_copy_only=False)):
        left, right = around(words, begin[i], texts.word_offsets[owner[i] + 1], first[i])
        first[i] -= alike(left, before[i].as_py())
        last[i] += alike(right, after[i].as_py())
    first = np.where(own >= 0, np.maximum(first, ends(begin + np.maximum(own, 0) // 2)), first)
    steps, some = np.zeros(len(words) + 1, dtype=np.int64), first < last
    np.add.at(steps, first[some], 1)
    np.add.at(steps, last[some], -1)
    return np.cumsum(steps[:-1]) > 0


def cut(batches: Iterator[pa.RecordBatch], text: str, repeated: str) -> Iterator[pa.RecordBatch]:
    """Take the ``repeated`` passages out of each text, with the space that follows them."""
    for batch in batches:
        for part, texts in slices(batch, text):
            begins = np.append(texts.starts, len(texts.bytes)).astype(np.int64)
            ends, filled = begins[1:].copy(), np.diff(texts.word_offsets) > 0
            ends[texts.word_offsets[1:][filled] - 1] = texts.offsets[1:][filled]
            steps = np.zeros(len(texts.bytes) + 1, dtype=np.int32)
            gone = np.flatnonzero(repeated_words(texts, part[repeated]))
            np.add.at(steps, begins[gone], 1)
            np.add.at(steps, ends[gone], -1)
            keep = np.cumsum(steps[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets].astype(np.int64)
            rest = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(texts.bytes[keep]))
            whole = part[text].is_valid().to_numpy(zero_copy_only=False)
            rest = pc.if_else(pa.array(whole), rest, None).cast(part[text].type)
            columns = {c: part[c] for c in part.schema.names if c != repeated} | {text: rest}
            yield pa.RecordBatch.from_pydict(columns)


def later_windows(lines: DataFrame) -> DataFrame:
    """The windows that repeat another, with the ``first`` of their kind: the one of the smallest id, then line.

    Windows with more than a thousandth of all rows are at most a thousand; they are joined without a shuffle, so
    that no task gets all rows of a frequent one.
    """
    first = lines.groupBy("code").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    frequent = F.col("n") * 1000 > lines.count()
    often = F.broadcast(first.where(frequent).select("code", "first"))
    others = lines.join(F.broadcast(often.select("code")), "code", "left_anti").join(first.where(~frequent).select("code", "first"), "code")
    return lines.join(often, "code").unionByName(others).where("struct(id, line) <> first")


def own_first() -> Column:
    """The line of the window that stays if it is in the same text, else -1."""
    same = (F.col("id") == F.col("first_id")) & (F.col("version") == F.col("first_version"))
    return F.when(same, F.col("first_line")).otherwise(-1).alias("own")


def with_surroundings(texts: DataFrame, later: DataFrame, scratch: Scratch) -> DataFrame:
    """Give the first and last marked runs of each repeated passage the words around the run that stays."""
    order = Window.partitionBy("id", "version", F.col("line") % 2).orderBy("line")
    apart = [F.coalesce(F.abs(F.col("line") - f("line").over(order)) > 2 * RUN, F.lit(True)) for f in (F.lag, F.lead)]
    later = scratch.write("repeated", later.withColumn("outer", (F.col("line") % 2 == 0) & (apart[0] | apart[1])))
    scratch.drop("later")
    asked = later.where("outer").groupBy("code").agg(F.first(F.struct("first_id", "first_version", "first_line")).alias("x"))
    asked = scratch.write("asked", asked.groupBy(F.col("x.first_id").alias("id"), F.col("x.first_version").alias("version")).agg(
        F.collect_list(F.struct("code", F.expr("x.first_line div 2").alias("at"))).alias("asked")))
    context = scratch.write("context", texts.join(asked, ["id", "version"]).select("text", "asked").mapInArrow(
        surroundings, "code long, before binary, after binary").dropDuplicates(["code"]))
    later = later.select("id", "version", "line", own_first(), F.when(F.col("outer"), F.col("code")).alias("code"))
    inner = later.where("code is null").withColumns({c: F.lit(None).cast("binary") for c in ("before", "after")})
    return later.join(context, "code").unionByName(inner)


def remove_repeated_lines(docs: DataFrame, inside: bool = False) -> DataFrame:
    """Remove from the documents (doc_id, text, any others) all lines that an earlier one holds already, as part
    of three consecutive lines or more. Lines without words do not count.

    With ``inside``, a passage also counts as repeated when LEAST words in a row are the same, wherever its lines
    break; of shorter ones within lines, those that hold a marked run. Such a passage goes up to the word where it
    parts from the one that stays.

    Of equal windows, the one in the smallest doc_id (then nearest the beginning) stays; the others are merged and
    removed. A text that repeats others from end to end becomes empty. Null and empty texts come back as they are,
    and so do all other columns. Rows that repeat both doc_id and text stay as one document does; null doc_ids
    come first.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    version = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).cast("long") * F.lit(1 << 31)
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = docs.select(known.alias("id"), version.alias("version"), "text")
    lines = scratch.write("windows", texts.mapInArrow(partial(windows, inside=inside), "code long, id long, line long"))
    split = [F.expr("line - line % 2147483648").alias("version"), F.expr("cast(line % 2147483648 as int)").alias("line")]
    later = scratch.write("later", later_windows(lines).select(
        "code", "id", *split, F.col("first.id").alias("first_id"),
        F.expr("first.line - first.line % 2147483648").alias("first_version"),
        F.expr("cast(first.line % 2147483648 as int)").alias("first_line")))
    scratch.drop("windows")
    if inside:
        later = with_surroundings(texts, later, scratch)
    else:
        later = later.select("id", "version", "line", own_first(), *[F.lit(None).cast("binary").alias(c) for c in ("before", "after")])
    later = later.groupBy("id", "version").agg(F.collect_list(F.struct("line", "own", "before", "after")).alias("repeated"))
    id_, version_, repeated = (free_name(docs, c) for c in ("id_of_row", "version_of_row", "repeated_lines"))
    later = later.toDF(id_, version_, repeated)
    rows = docs.withColumns({id_: known, version_: version}).join(later, [id_, version_], "left").drop(id_, version_)
    none = F.array().cast("array<struct<line:int,own:int,before:binary,after:binary>>")
    rows = rows.withColumn(repeated, F.coalesce(repeated, none))
    return rows.mapInArrow(partial(cut, text="text", repeated=repeated), docs.schema)


def documents_with_new_text(docs: DataFrame, inside: bool = False) -> DataFrame:
    """``remove_repeated_lines``, without the documents that had words and have none left."""
    blank = free_name(docs, "was_blank")
    rows = remove_repeated_lines(docs.withColumn(blank, ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")), inside)
    return rows.where(F.col(blank) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(blank)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that no earlier document holds, and its length before and after."""
    docs = read_rows(spark, folder, "documents").select("doc_id", "text", F.char_length("text").alias("chars_before"))
    return remove_repeated_lines(docs).withColumn("chars_after", F.char_length("text"))
