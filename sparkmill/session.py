"""Session helpers.

The library never needs its own session: every function takes the caller's SparkSession. These helpers
exist for command-line use and tests, and to find the shared folder for checkpoints and stored tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Streaming state in RocksDB on each executor's local disk, with only changes uploaded to the checkpoint
# per batch: state such as one row per (track, user) pair outgrows executor memory in the default store.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sparkmill",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and streaming state in RocksDB.

    On a cluster leave ``master`` unset so that spark-submit decides. ``shuffle_partitions`` should be
    sized so that one shuffle partition holds roughly 100-200 MB; adaptive execution coalesces the rest.
    A streaming checkpoint remembers its state store, so keep the same store for the life of a job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        **ROCKSDB_STATE,
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stored tables and lineage cuts live under it, so it must be on storage that
    every executor and the driver can reach (HDFS, S3, ...). It is an error when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Give a session that names no checkpoint folder, as in a local trial, a temporary one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="sparkmill-"))


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder path under the checkpoint root (not created here)."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be used by Python file functions."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
