"""A file format for token ids: blocks of ids as byte planes, each compressed by itself, with an index.

The files are Parquet, so Spark commits them and any store can hold them. A row is a chunk of whole documents:
their ids and token counts, the ``planes`` one after the other, and in ``ends`` where each plane ends. Blocks
have BLOCK ids (a chunk's last has fewer); the first plane of a block holds the lowest byte of all its ids, the
fourth the highest. High bytes hardly vary, so their planes shrink to almost nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.encoding import encoder, with_end
from sparkmill.llm.tables import read_rows, shared_folder
from sparkmill.llm.words import slices

BLOCK = 1 << 16
CHUNKS = "part int, before long, doc_ids array<long>, counts array<long>, ends array<long>, planes binary"


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compress 32-bit ids: the end of each plane, and all planes."""
    packer, ends, found = zstandard.ZstdCompressor(level=1), [0], []
    for k in range(0, len(ids), BLOCK):
        for plane in np.ascontiguousarray(ids[k:k + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T):
            found.append(packer.compress(plane.tobytes()))
            ends.append(ends[-1] + len(found[-1]))
    return ends[1:], b"".join(found)


def from_planes(ends: list[int], planes: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` up to ``last``, read from their planes alone."""
    opener, blocks, starts = zstandard.ZstdDecompressor(), [], [0, *ends]
    for k in range(4 * first, len(ends) if last is None else 4 * last, 4):
        rows = [np.frombuffer(opener.decompress(planes[starts[i]:ends[i]]), dtype=np.uint8) for i in range(k, k + 4)]
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def encode_chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part_id, before = TaskContext.get().partitionId(), 0
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), *((c, pa.list_(pa.int64())) for c in (
        "doc_ids", "counts", "ends")), ("planes", pa.binary())])
    for batch in batches:
        for part, texts in slices(batch, "text"):
            ids, begins = with_end(*encoder(tokenizer).encode(texts), end_id)
            ends, planes = to_planes(ids)
            row = [part_id, before, part["doc_id"].to_pylist(), np.diff(begins), ends, planes]
            before += len(ids)
            yield pa.RecordBatch.from_pydict({f.name: pa.array([x], f.type) for f, x in zip(schema, row, strict=True)})


def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks -> a row per document: its part, where it begins there, and its ids as little-endian bytes."""
    for batch in batches:
        for chunk in batch.to_pylist():
            ids, ends = from_planes(chunk["ends"], chunk["planes"]), np.cumsum(chunk["counts"])
            starts = ends - chunk["counts"]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([chunk["part"]] * len(ends), pa.int32()), "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "start": pa.array(starts + chunk["before"]), "n_tokens": pa.array(chunk["counts"], pa.int64()),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())})


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all documents (doc_id, text), ``end_id`` after each, and write them in ascending doc_id order.

    A null or empty text is its end id alone. Null doc_ids come first; rows with equal doc_ids are ordered by
    text. The files are parts of one sequence of ids in the order of their ``part``.
    """
    order = [F.asc_nulls_first("doc_id"), F.asc_nulls_first("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    rows.mapInArrow(partial(encode_chunks, tokenizer=tokenizer, end_id=end_id), CHUNKS).write.option(
        "compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of such files: doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    which are little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    total, begins = 0, []
    for part, ids in sizes.orderBy("part").collect():
        begins.append((part, total))
        total += ids
    begins = spark.createDataFrame(begins, "part int, base long")
    return (chunks.mapInArrow(decode_documents, "part int, doc_id long, start long, n_tokens long, ids binary")
            .join(F.broadcast(begins), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"))


def documents_from_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and name each document's ids by their crc32."""
    path = f"{shared_folder(spark)}/token-files-{os.urandom(8).hex()}"
    write_token_files(read_rows(spark, folder, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
