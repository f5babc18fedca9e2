"""Exact search for the largest inner products by pivot-table elimination."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.vectors import matrix, usable

BLOCK = 2048
CHUNK = 256


def table(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all rows to all pivots."""
    squares = (rows ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def to_blocks(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Vectors -> blocks of up to BLOCK vectors of one length, with their table of distances to the pivots."""
    for batch in batches:
        sizes = pc.list_value_length(batch["codes"]).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            for k in range(0, len(same), BLOCK):
                part = same.slice(k, BLOCK)
                codes = matrix(part["codes"]).astype(np.float64)
                row = (int(size), part["vec_id"].to_numpy().tobytes(), codes.astype(np.int64).tobytes(),
                       table(codes, pivots[int(size)]).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["size", "ids", "codes", "distances"])


def search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a query block and a vector block -> each query's best ``k`` of that block.

    |d(q, p) - d(x, p)| bounds the distance of q and x from below, so the largest over all pivots p bounds their
    inner product from above. Vectors are evaluated in the order of that bound until the next bound is under
    the k-th best product.
    """
    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
            codes, queries = (np.frombuffer(row[c], dtype=np.int64).reshape(-1, row["size"]) for c in ("codes", "query_codes"))
            near, query_near = (np.frombuffer(row[c]).reshape(len(x), -1) for c, x in (
                ("distances", ids), ("query_distances", query_ids)))
            norms, query_norms = ((x.astype(np.float64) ** 2).sum(axis=1) for x in (codes, queries))
            found: list[tuple[int, int, int]] = []
            for query, number, norm, own in zip(queries, query_ids.tolist(), query_norms, query_near, strict=True):
                lowest = np.abs(near - own).max(axis=1)
                bound = (norm + norms - lowest ** 2) / 2 + 1e-9 * (norm + norms) + 1
                order = np.argsort(-bound)
                best_scores, best_ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
                for at in range(0, len(order), CHUNK):
                    if len(best_scores) == k and bound[order[at]] < best_scores[-1]:
                        break
                    some = order[at:at + CHUNK]
                    some = some[ids[some] != number]
                    scores = np.concatenate([best_scores, codes[some] @ query])
                    both = np.concatenate([best_ids, ids[some]])
                    top = np.lexsort((both, -scores))[:k]
                    best_scores, best_ids = scores[top], both[top]
                found += [(number, i, s) for i, s in zip(best_ids.tolist(), best_scores.tolist(), strict=True)]
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def exact_neighbours(embeddings: DataFrame, queries: str, k: int = 5, scale: int = 256, pivots: int = 32) -> DataFrame:
    """The ``k`` vectors with the largest integer inner products for each row that the condition ``queries`` picks.

    Components count as floor(scale * x); products must fit 64 bits. A query's own vec_id is no candidate, ties
    go to the smaller vec_id, and a query with fewer candidates gets them all: rows of query_id, rank (from 1),
    vec_id and score. Rows without a vec_id or with a null, missing or non-finite component take no part;
    vectors of different lengths are not compared.

    Queries meet vectors block by block. ``pivots`` vectors of each length, chosen by a hash, serve all.
    """
    scratch = Scratch(embeddings.sparkSession, "exact-search")
    codes = usable(embeddings, zero=True).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("codes"))
    by_size = Window.partitionBy(F.size("codes")).orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen: dict[int, list[list[int]]] = {}
    for row in codes.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= pivots).collect():
        chosen.setdefault(len(row.codes), []).append(row.codes)
    tables = {size: np.array(rows, dtype=np.float64) for size, rows in chosen.items()}
    schema = "size long, ids binary, codes binary, distances binary"
    to_table = partial(to_blocks, pivots=tables)
    blocks = scratch.write("blocks", codes.mapInArrow(to_table, schema).withColumn("block", F.monotonically_increasing_id()))
    asked = scratch.write("queries", codes.where(queries).coalesce(8).mapInArrow(to_table, schema))
    asked = asked.toDF("size", "query_ids", "query_codes", "query_distances")
    targets = asked.join(blocks.select("size", "block"), "size").repartition("block")
    best = targets.join(blocks.drop("size"), "block").drop("block").mapInArrow(
        partial(search, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five exact nearest of every fiftieth vector."""
    return exact_neighbours(read_rows(spark, folder, "embeddings"), "vec_id % 50 = 0")
