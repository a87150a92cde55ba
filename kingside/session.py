"""Helpers that read, but never change, the caller's session settings.

The caller owns the SparkSession. Jobs that need a shared folder (to cut
lineage or to write result tables) take it from ``spark.checkpoint.dir`` or
the SparkContext's checkpoint directory, the folder a cluster names for
exactly this purpose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedFolderMissing(RuntimeError):
    """Raised when a job needs a shared folder and the session names none."""


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the SparkContext's checkpoint directory when it is set; otherwise
    ``spark.checkpoint.dir`` from the session configuration, which then also
    becomes the SparkContext's checkpoint directory. A local-mode session
    without either gets a new folder on the local disk; a cluster session
    without either is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise SharedFolderMissing(
                "set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, a shared mount)"
            )
        # In local mode every task runs on this machine, so its disk is the shared storage.
        conf_dir = tempfile.mkdtemp(prefix="kingside-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def store_root(spark: SparkSession) -> str:
    """The shared folder itself (``spark.checkpoint.dir``), the same for every application.

    Unlike the SparkContext's checkpoint directory, which gets a sub-folder
    per application, this is where results meant to outlive one application
    (such as tuned models) are kept. Falls back to ``shared_dir``.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    return conf_dir.rstrip("/") if conf_dir else shared_dir(spark).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run's results."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages never recompute it.

    A reliable checkpoint survives the loss of any executor. When the session
    names no shared folder the rows are persisted (memory, then disk) instead,
    and Spark recomputes lost blocks from lineage.
    """
    try:
        shared_dir(df.sparkSession)
    except SharedFolderMissing:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    The side is persisted and counted first, so the check runs on the real
    size; above ``max_rows`` the plain DataFrame is returned and Spark plans a
    shuffle join (which adaptive execution may still turn into a broadcast).
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
