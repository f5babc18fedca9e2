"""Intermediate tables, written where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that is no column of ``frame``."""
    while name.lower() in {c.lower() for c in frame.columns}:
        name += "_"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a session without one, as in tests, gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmill-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


class Scratch:
    """Named Parquet tables in one new folder: later steps read them instead of repeating what came before,
    also after an executor is lost."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        self.written.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table written by this object that nothing reads any more."""
        self.written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
