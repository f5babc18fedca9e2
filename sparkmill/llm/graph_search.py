"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.vectors import matrix, usable

#: At most so many vectors compare themselves with each other at once.
MEETING = 1024
SPREAD = 127
#: Vectors of one length whose surroundings are the cells where neighbours first meet.
PIVOTS = 256
#: The graph is done when a round replaces less than this share of all neighbours.
FEW = 0.05


def lifted(column: pa.Array, largest: float) -> np.ndarray:
    """Vectors of one length with one more component that lifts them all to the length of the largest, so that near
    means large inner product. It is kept as its distance from that length, which stays exact for short vectors."""
    rows = matrix(column) / largest
    squares = (rows ** 2).sum(axis=1)
    return np.column_stack([rows, squares / (1 + np.sqrt(np.maximum(0, 1 - squares)))])


def encode(batches: Iterator[pa.RecordBatch], largest: float, pivots: dict[int, np.ndarray], cells: int) -> Iterator[pa.RecordBatch]:
    """Vectors -> a byte per component with a scale for each vector, and the ``cells`` nearest pivots, each with the
    nearest other one."""
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            rows, around = lifted(part["embedding"], largest), pivots[int(size)]
            order = np.argsort((around ** 2).sum(axis=1) / 2 - rows @ around.T, axis=1)[:, :max(2, cells)]
            others = np.where(np.arange(order.shape[1]) == 0, order[:, min(1, order.shape[1] - 1)][:, None], order[:, :1])
            places = [[{"centre": int(size) * PIVOTS + c, "beside": o} for c, o in zip(*x, strict=True)]
                      for x in zip(order[:, :cells].tolist(), others[:, :cells].tolist(), strict=True)]
            scale = np.abs(rows[:, :-1]).max(axis=1) / SPREAD
            codes = np.round(rows[:, :-1] / scale[:, None]).astype(np.int8)
            codes = np.column_stack([codes, np.column_stack([scale, rows[:, -1]]).astype(np.float32).view(np.int8)])
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array([x.tobytes() for x in codes], pa.binary()),
                 pa.array(places, pa.list_(pa.struct([("centre", pa.int64()), ("beside", pa.int64())])))], ["id", "code", "cells"])


def decode(codes: pa.BinaryArray) -> np.ndarray:
    """The vectors of one length behind their codes, the lifting component last."""
    ends = np.frombuffer(codes.buffers()[1], dtype=np.int32)[codes.offset:][:len(codes) + 1]
    rows = np.frombuffer(codes.buffers()[2], dtype=np.int8)[ends[0]:ends[-1]].reshape(len(codes), -1)
    scale, lift = np.ascontiguousarray(rows[:, -8:]).view(np.float32).T
    return np.column_stack([rows[:, :-8] * scale[:, None], lift])


def meet(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Members sorted by where they meet -> for each, the nearest ``most`` of those it met that are nearer than its
    farthest neighbour. Of a crowd, up to MEETING members at a time compare themselves."""
    for batch in batches:
        lengths = pc.binary_length(batch["code"]).to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            centre, ids, worst = (part[c].to_numpy() for c in ("centre", "id", "worst"))
            rows = decode(part["code"])
            half = (rows ** 2).sum(axis=1) / 2
            bounds = np.flatnonzero(np.concatenate([[True], centre[1:] != centre[:-1], [True]])).tolist()
            who, counts, others, found = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                for a in range(begin, end - 1, MEETING):
                    b = min(end, a + MEETING)
                    scores = rows[a:b] @ rows[a:b].T
                    scores -= half[a:b, None] + half[a:b]
                    np.fill_diagonal(scores, -np.inf)
                    better = scores > worst[a:b, None]
                    if b - a - 1 > most:
                        better &= scores >= np.partition(scores, b - a - most, axis=1)[:, b - a - most, None]
                        for i in np.flatnonzero(better.sum(axis=1) > most):  # copies tie
                            better[i, np.flatnonzero(better[i])[np.argsort(-scores[i, better[i]], kind="stable")[most:]]] = False
                    who.append(ids[a:b])
                    counts.append(better.sum(axis=1))
                    others.append(ids[a:b][np.nonzero(better)[1]])
                    found.append(scores[better])
            if not who:
                continue
            offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x)) for x in (others, found)]
            out = pa.RecordBatch.from_arrays([pa.array(np.concatenate(who)), *lists], ["id", "others", "scores"])
            yield out.filter(pa.array(np.diff(offsets) > 0))


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` distinct ids with the highest scores, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    first = np.sort(np.unique(ids, return_index=True)[1])[:count]
    return ids[first], scores[first]


def merge(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """Nodes with their neighbours so far and those they met -> the nearest of both, and how many are new."""
    for batch in batches:
        met = batch["met"].flatten()
        at = [pc.list_parent_indices(batch["near"]).to_numpy(), pc.list_parent_indices(batch["met"]).to_numpy().repeat(
            pc.list_value_length(met.field("others")).to_numpy())]
        ids, scores = (np.concatenate([batch[old].flatten().to_numpy(), met.field(new).flatten().to_numpy()])
                       for old, new in (("near", "others"), ("near_scores", "scores")))
        new, at = np.arange(len(ids)) >= len(at[0]), np.concatenate(at)
        order = np.lexsort((ids, at))  # stable: a neighbour so far comes before its repetition
        order = order[np.concatenate([[True], (np.diff(ids[order]) != 0) | (np.diff(at[order]) != 0)])[:len(order)]]
        order = order[np.lexsort((-scores[order], at[order]))]
        starts = np.searchsorted(at[order], np.arange(len(batch) + 1))
        order = order[np.arange(len(order)) - starts[at[order]] < neighbours]
        offsets = np.searchsorted(at[order], np.arange(len(batch) + 1)).astype(np.int32)
        full = np.diff(offsets) == neighbours
        worst = np.full(len(batch), -np.inf, dtype=np.float32)
        worst[full] = scores[order][offsets[1:][full] - 1]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["code"], pa.ListArray.from_arrays(offsets, ids[order]), pa.ListArray.from_arrays(offsets, scores[order]),
             pa.array(worst), pa.array(np.bincount(at[order][new[order]], minlength=len(batch)).astype(np.int32))],
            ["id", "code", "near", "near_scores", "worst", "new"])


def neighbour_graph(vectors: DataFrame, scratch: Scratch, neighbours: int = 48, cells: int = 8, centres: int = 32) -> DataFrame:
    """NN-descent over (vec_id, embedding): each node's approximate nearest ``neighbours``, nearest first.

    Nodes first meet around pivots, which are vectors chosen by a hash. In each round a node then meets, at each of
    its nearest ``centres`` neighbours, the others that have that one among theirs, and keeps the nearest, until a
    round changes few. Members are dealt out by ranges, so that those of a crowded centre meet in several tasks.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, largest = vectors.agg(F.count("*"), F.max(norm)).first()
    largest = largest or 1.0
    by_size = Window.partitionBy(F.size("embedding")).orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen: dict[int, list] = {}
    for row in vectors.withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= min(PIVOTS, 2 + count // 100)).collect():
        chosen.setdefault(len(row.embedding), []).append(row.embedding)
    pivots = {size: lifted(pa.array(rows), largest) for size, rows in chosen.items()}
    nodes = scratch.write("codes", vectors.mapInArrow(
        partial(encode, largest=largest, pivots=pivots, cells=cells), "id long, code binary, cells array<struct<centre:long,beside:long>>"))
    graph = nodes.select("id", "code", F.array().cast("array<long>").alias("near"), F.array().cast("array<float>").alias("near_scores"))
    members = nodes.select(F.inline("cells"), "id", "code", F.lit(float("-inf")).cast("float").alias("worst"))
    for step in itertools.count():
        if step:
            members = graph.select(F.explode(F.concat(F.slice("near", 1, centres), F.array("id"))).alias("centre"), F.xxhash64(
                "id", F.lit(step)).alias("beside"), "id", "code", "worst")
        met = members.repartitionByRange("centre", "beside").sortWithinPartitions("centre", "beside").mapInArrow(
            partial(meet, most=neighbours // 3 if step else neighbours // 2), "id long, others array<long>, scores array<float>")
        met = met.groupBy("id").agg(F.collect_list(F.struct("others", "scores")).alias("met"))
        graph = scratch.write(f"graph-{step}", graph.join(met, "id", "left").mapInArrow(
            partial(merge, neighbours=neighbours),
            "id long, code binary, near array<long>, near_scores array<float>, worst float, new int"))
        if step:
            scratch.drop(f"graph-{step - 1}")
            if (graph.agg(F.sum("new")).first()[0] or 0) <= FEW * neighbours * count:
                return graph


def visit(batches: Iterator[pa.RecordBatch], width: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Score the nodes that each query reached; open the ``width`` best that it has not been at."""
    for batch in batches:
        rows = []
        for i, row in enumerate(batch.drop_columns("reached").to_pylist()):
            reached, ids, scores = batch["reached"][i].values, np.array(row["found"], np.int64), np.array(row["scores"], np.float32)
            if len(reached):
                query = decode(batch["code"].slice(i, 1))[0, :-1]
                ids = np.concatenate([reached.field("node").to_numpy(), ids])
                scores = np.concatenate([decode(reached.field("code"))[:, :-1] @ query, scores])
            ids, scores = best(ids, scores, beam)
            been = row["been"] + row["open"]
            rows.append((row["query_id"], row["code"], ids, scores, been, ids[~np.isin(ids, been)][:width]))
        types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["query_id", "code", "found", "scores", "been", "open"])


def entries(graph: DataFrame, count: int) -> DataFrame:
    """For each length of vectors, ``count`` nodes from which every query of that length also starts: a group of
    nodes that lie close together may have no link to the rest of the graph."""
    place = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("id"), "id"))
    sized = graph.select("id", F.octet_length("code").alias("size")).withColumn("place", place)
    return sized.where(F.col("place") <= count).groupBy("size").agg(F.collect_list("id").alias("entries"))


def near_neighbours(embeddings: DataFrame, queries: str, k: int = 20, width: int = 48, beam: int = 192) -> DataFrame:
    """About the ``k`` largest inner products for each row that the condition ``queries`` picks.

    Every vector is indexed. A query starts from its own node and from a few that all share, more than ``k``, so it
    finds ``k`` vectors if there are as many. In each round it goes on to the neighbours of the ``width`` best nodes
    that it has reached but not been at, until it has been at all of its best ``beam``. These are then measured in
    double precision on the original vectors: rows of query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. A query's own vec_id is no candidate. Rows without a vec_id, null or zero vectors and those with a
    null or non-finite component take no part; vectors of different lengths are not compared.
    """
    scratch = Scratch(embeddings.sparkSession, "graph-search")
    vectors = usable(embeddings, zero=False).dropDuplicates(["vec_id"])
    graph = neighbour_graph(vectors, scratch)
    asked = graph.where(F.expr(queries.replace("vec_id", "id"))).withColumn("size", F.octet_length("code")).join(entries(graph, k + 4), "size")
    state = asked.select(
        F.col("id").alias("query_id"), "code", F.array().cast("array<long>").alias("found"), F.array().cast("array<float>").alias(
            "scores"), F.array().cast("array<long>").alias("been"), F.array_distinct(F.concat(F.array("id"), F.slice("near", 1, width), "entries")).alias("open"))
    for step in itertools.count():
        reached = (state.select("query_id", F.explode("open").alias("id")).join(graph.select("id", F.concat(F.array("id"), "near").alias("near")), "id")
                   .groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("nodes"))
                   .join(state.select("query_id", "found"), "query_id")
                   .select("query_id", F.explode(F.array_except("nodes", "found")).alias("node")).where("node <> query_id"))
        reached = reached.join(graph.select(F.col("id").alias("node"), F.col("code").alias("of_node")), "node").groupBy(
            "query_id").agg(F.collect_list(F.struct("node", F.col("of_node").alias("code"))).alias("reached"))
        state = scratch.write(f"search-{step}", state.join(reached, "query_id", "left").withColumn(
            "reached", F.coalesce("reached", F.array().cast("array<struct<node:long,code:binary>>"))).mapInArrow(
            partial(visit, width=width, beam=beam),
            "query_id long, code binary, found array<long>, scores array<float>, been array<long>, open array<long>"))
        if step:
            scratch.drop(f"search-{step - 1}")
        if state.where(F.size("open") > 0).isEmpty():
            break
    pairs = state.select("query_id", F.explode("found").alias("vec_id"))
    asked = vectors.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    product = F.aggregate(F.zip_with("query", "embedding", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    scored = pairs.join(vectors, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About twenty nearest vectors of every twentieth vector."""
    return near_neighbours(read_rows(spark, folder, "embeddings"), "vec_id % 20 = 0")
