"""Append-only versioned tables with a commit ledger.

A table folder holds one sub-folder per written version and attempt, and a
``_commits`` ledger (itself append-only parquet) naming the attempt that
completed each version. Writers never delete or overwrite: a failed or
replayed attempt leaves an uncommitted folder that readers ignore, and a
version already in the ledger is not written again. This makes batch reruns
and micro-batch replays idempotent without removing anything.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "version long, path string"


def _ledger(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def commits(spark: SparkSession, table: str) -> DataFrame | None:
    """(version, path) of every committed version, the first commit of a version winning."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(_ledger(table))
    except AnalysisException:
        return None
    return ledger.groupBy("version").agg(F.min("path").alias("path"))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    c = commits(spark, table)
    return [] if c is None else sorted(r.version for r in c.select("version").collect())


def is_committed(spark: SparkSession, table: str, version: int) -> bool:
    c = commits(spark, table)
    return c is not None and c.where(F.col("version") == version).limit(1).count() > 0


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write ``df`` as ``version`` of ``table`` into a new attempt folder, then commit it."""
    path = f"{table.rstrip('/')}/version={version}/attempt=a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(version, path)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(_ledger(table))
    return path


def last_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The newest committed version, or the newest one under ``below``."""
    c = commits(spark, table)
    if c is None:
        return None
    return (c if below is None else c.where(F.col("version") < below)).agg(F.max("version")).first()[0]


def read_versions(spark: SparkSession, table: str, below: int | None = None, done_in: str | None = None) -> DataFrame | None:
    """Rows of the committed versions, with a ``version`` column.

    The table folder is scanned once (Spark lists the version folders in
    parallel) and semi-joined with the ledger on (version, attempt), so
    uncommitted attempts are skipped without listing versions on the driver.
    ``below`` keeps versions smaller than it; ``done_in`` names a table whose
    ledger must have the version too.
    """
    c = commits(spark, table)
    if c is None:
        return None
    if below is not None:
        c = c.where(F.col("version") < below)
    if done_in is not None:
        done = commits(spark, done_in)
        c = c.join(done.select("version"), "version", "semi") if done is not None else c.limit(0)
    chosen = c.select("version", F.regexp_extract("path", r"attempt=([^/]+)$", 1).alias("attempt"))
    rows = spark.read.parquet(table.rstrip("/")).withColumn("version", F.col("version").cast("long"))
    return rows.join(chosen, on=["version", "attempt"], how="left_semi").drop("attempt")


def read_latest(spark: SparkSession, table: str, version: int | None = None) -> DataFrame | None:
    """Rows of the newest committed version, or of the given one; None when there is none."""
    version = last_version(spark, table) if version is None else version
    if version is None:
        return None
    found = commits(spark, table).where(F.col("version") == version).first()
    return None if found is None else spark.read.parquet(found["path"])


def next_version(spark: SparkSession, table: str) -> int:
    last = last_version(spark, table)
    return 0 if last is None else last + 1
