"""Quality scores by a vote of the most similar labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.tables import free_name, read_rows
from sparkmill.llm.words import Texts, slices

#: Kinds of bytes: small letters 0, parts of other letters 1, capitals 2, digits 3, white space 4, line feeds 5,
#: then each ASCII sign by itself.
KINDS = np.ones(256, dtype=np.int64)
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[[9, 11, 12, 13, 32]], KINDS[10] = 0, 2, 3, 4, 5
SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
KINDS[SIGNS] = np.arange(6, 6 + len(SIGNS))
SIDE = 6 + len(SIGNS)
WORD_BUCKETS = 512
TERMS = SIDE * SIDE + 1 + WORD_BUCKETS
REPEAT_WEIGHT = 8


@dataclass
class Voters:
    """Labelled documents as unit vectors of the latent space, their labels, and the way into that space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_shares(texts: Texts) -> np.ndarray:
    """Per text, square roots of the shares of its terms: pairs of neighbouring byte kinds, words that repeat
    the word before them, and words by hash bucket."""
    n = len(texts)
    doc, kind = np.repeat(np.arange(n), np.diff(texts.offsets)), KINDS[texts.bytes]
    same = doc[1:] == doc[:-1]
    pairs = doc[1:][same] * SIDE * SIDE + kind[:-1][same] * SIDE + kind[1:][same]
    words, owner = texts.word_hashes(), np.repeat(np.arange(n), np.diff(texts.word_offsets))
    repeats = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    terms = np.hstack([
        np.bincount(pairs, minlength=n * SIDE * SIDE).reshape(n, -1),
        REPEAT_WEIGHT * np.bincount(repeats, minlength=n)[:, None],
        np.bincount(owner * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64),
                    minlength=n * WORD_BUCKETS).reshape(n, -1)]).astype(np.float32)
    return np.sqrt(terms / np.maximum(1, np.diff(texts.offsets))[:, None].astype(np.float32))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1, keepdims=True))


def labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            rows = [x.tobytes() for x in term_shares(texts)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(rows, pa.binary())],
                                             ["doc_id", "label", "terms"])


def latent_space(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """All labelled documents' terms -> one row with the arrays of ``Voters`` as bytes; none without documents."""
    rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("label", pa.float64()), ("terms", pa.binary())])).sort_by("doc_id")
    if rows.num_rows:
        terms = np.stack([np.frombuffer(x, dtype=np.float32) for x in rows["terms"].to_pylist()])
        weights = (np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 0.1).astype(np.float32)
        terms = unit(terms * weights)
        axes = np.linalg.eigh(terms.T @ terms)[1][:, -dimensions:]
        found = [weights, np.ascontiguousarray(axes), unit(terms @ axes), rows["label"].to_numpy()]
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in found], ["weights", "axes", "vectors", "labels"])


def fit_voters(docs: DataFrame, labels: DataFrame, most: int = 4000, dimensions: int = 32) -> Voters | None:
    """Learn from at most ``most`` labelled documents, chosen by a hash of doc_id, whatever the corpus holds.

    ``labels`` has doc_id and label (0 or 1). Returns None when no document has a label. One task fits the latent
    space, since what it reads is bounded by ``most``; the driver gets its small result only.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(labelled_terms, "doc_id long, label double, terms binary"))
    fitted = rows.repartition(1).mapInArrow(partial(latent_space, dimensions=dimensions), "weights binary, axes binary, vectors binary, labels binary").first()
    if fitted is None:
        return None
    weights, axes, vectors = (np.frombuffer(x, dtype=np.float32) for x in fitted[:3])
    return Voters(weights, axes.reshape(len(weights), -1), vectors.reshape(-1, len(axes) // len(weights)), np.frombuffer(fitted[3], dtype=np.float64))


def vote(batches: Iterator[pa.RecordBatch], shared: Broadcast, neighbours: int, steepness: int,
         keep: list[str], name: str) -> Iterator[pa.RecordBatch]:
    voters = shared.value
    count = min(neighbours, len(voters.labels))
    for batch in batches:
        for part, texts in slices(batch, "text"):
            cosines = unit(term_shares(texts) * voters.weights @ voters.axes) @ voters.vectors.T
            nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3).astype(np.float64) ** steepness
            score = (weight * voters.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
            score = np.where(np.diff(texts.offsets) > 0, score, voters.labels.mean())
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(np.clip(score, 0, 1))], [*keep, name])


def quality_scores(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None, name: str = "score",
                   neighbours: int = 11, steepness: int = 8) -> DataFrame:
    """Score every document (doc_id, text) from 0 to 1: the similarity-weighted share of label 1 among its
    nearest labelled documents, by exact cosines over the whole text.

    Only ``labels`` (doc_id, label) teaches; see ``fit_voters`` for the bound on what is broadcast. Each input
    row gives a row, repeated or null doc_ids included, with the columns to ``keep`` (doc_id) and the score as
    ``name``. A null or empty text gets the share of label 1 among all voters. Without any labelled document
    every score is 1, so that nothing is rejected unjudged.
    """
    keep = keep or ["doc_id"]
    voters = fit_voters(docs, labels)
    if voters is None:
        return docs.select(*keep, F.lit(1.0).alias(name))
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    schema = docs.select(*keep, F.lit(1.0).alias(name)).schema
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        partial(vote, shared=shared, neighbours=neighbours, steepness=steepness, keep=keep, name=name), schema)


def held_out() -> Column:
    """A quarter of all doc_ids, whose labels are set aside for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    score = free_name(docs, "quality_score")
    return quality_scores(docs, labels, docs.columns, score).where(F.col(score) >= least).drop(score)


def taught_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Three quarters of the quality labels; the others are for measuring."""
    return read_rows(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; from 0.7 on a document is good."""
    return quality_scores(read_rows(spark, folder, "documents"), taught_labels(spark, folder)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
