"""Packing of documents into token windows of one length by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.encoding import encoder, with_end
from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.words import slices

PIECES_PER_LOT = 1024
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal the sizes out to windows with nearly equal sums: the window of each.

    Every size begins as a partition of its own, full in one window and empty in the others. The two
    partitions with the largest imbalance are merged again and again, the fullest windows of one with the
    emptiest of the other, so that their imbalances cancel out.
    """
    joined_to, heap = np.arange(len(sizes)), []
    for i, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        sums[0], members[0] = size, i
        heap.append((-size, i, sums, members))
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, members = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums, others = sums + other[::-1], others[::-1]
        both = (members >= 0) & (others >= 0)
        joined_to[others[both]] = members[both]
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order] - sums[order[-1]], np.where(members >= 0, members, others)[order]
        heapq.heappush(heap, (-int(sums[0]), number, sums, members))
    while (joined_to[joined_to] != joined_to).any():
        joined_to = joined_to[joined_to]
    found, members = np.zeros(len(sizes), dtype=np.int64), heap[0][3]
    found[members[members >= 0]] = np.flatnonzero(members >= 0)
    return found[joined_to]


def deal(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows for sizes up to ``capacity``: the fewest that could hold them, one more while any overflows."""
    window = np.zeros(len(sizes), dtype=np.int64)
    full, part = np.flatnonzero(sizes == capacity), np.flatnonzero(sizes < capacity)
    if len(part):
        count = -int(-sizes[part].sum() // capacity)
        while True:
            window[part] = difference(sizes[part], count)
            if np.bincount(window[part], sizes[part]).max() <= capacity:
                break
            count += 1
        window[full] = count + np.arange(len(full))
    else:
        window[full] = np.arange(len(full))
    return window


def pack_lot(number: int, lot: pa.Table, capacity: int) -> pa.Table:
    lot = lot.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
    length = lot["length"].to_numpy()
    window = deal(length, capacity)
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(length[order])
    first = np.append(True, np.diff(window[order]) > 0)
    base = (ends - length[order])[first][np.cumsum(first) - 1]
    offset = np.zeros(len(length), dtype=np.int64)
    offset[order] = ends - length[order] - base
    return (lot.drop_columns(["lot"]).append_column("sequence_id", pa.array(number * PIECES_PER_LOT ** 2 + window))
            .append_column("offset", pa.array(offset)))


def pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> whole windows from the beginning of each document, the rest in quarters of a window."""
    for batch in batches:
        for part, texts in slices(batch, "text"):
            ids, begins = with_end(*encoder(tokenizer).encode(texts), end_id)
            rows = []
            for i, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
                whole = end - (end - begin) % capacity
                cuts = [*range(begin, whole, capacity), *range(whole, end, capacity // 4), end]
                rows += [(i, a - begin, b - a, zlib.crc32(ids[a:b]), end - begin)
                         for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            owner, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owner)), *map(pa.array, columns)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens with little padding.

    A row per piece of a document: ``start`` and ``length`` in the document's ids, their crc32, the
    document's ids in all, and the piece's ``sequence_id`` and ``offset`` there. Every id, the ``end_id``
    after each document included, lies in exactly one piece. A null or empty text is its end id alone. Rows
    that repeat a doc_id, or have none, are packed as documents of their own.

    Pieces are dealt at random into lots of about a thousand, each of which is balanced by itself; what a
    lot's last window lacks is a small part of it.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    cut = scratch.write("pieces", docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity), PIECES))
    lots = max(1, round(cut.count() / PIECES_PER_LOT))
    lot = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(lots))

    def balance(key: tuple[pa.Scalar, ...], pieces_of_lot: pa.Table) -> pa.Table:
        return pack_lot(key[0].as_py(), pieces_of_lot, capacity)

    return cut.withColumn("lot", lot).groupBy("lot").applyInArrow(balance, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_rows(spark, folder, "documents"), path, end_id=1)
