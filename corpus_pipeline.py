"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies ``STAGES`` to ``<folder>/documents.parquet``. Each stage takes the session, the
documents that its predecessor left and the folder with the other tables; all but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm import lines, mixing, near_duplicates, packing, quality
from sparkmill.llm.tables import Scratch, read_rows


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents of low quality."""
    return quality.good_documents(docs, quality.taught_labels(spark, folder))


def keep_new_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines and passages inside lines that an earlier document holds, and documents that hold nothing else."""
    return lines.documents_with_new_text(docs, inside=True).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [("quality", keep_good), ("repeated lines", keep_new_text), ("near-duplicates", keep_one_of_each),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    scratch, docs = Scratch(spark, "pipeline"), read_rows(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(f"stage-{number}", stage(spark, docs, folder))
    return docs
