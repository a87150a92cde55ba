"""Intermediate results as tables in the shared folder, so that a lost executor costs no recomputation, and joins on uneven keys."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kingside.session import new_output_dir

#: A key is heavy when it holds more than one in so many rows; fewer keys than this can be.
HEAVY_SHARE = 1000
#: How long Spark is given to clean up after a collection.
CLEANING_SECONDS = 0.5


def stored(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    ``rows_a_file`` keeps very large rows apart, as readers take in many rows of a file at once.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It does so when the driver's JVM collects what referred to them, which a
    driver with little to do may put off until the disks are full. The last
    job's shuffles go with a second collection only, once Spark has cleaned up
    after the first.
    """
    spark.sparkContext._jvm.System.gc()
    time.sleep(CLEANING_SECONDS)
    spark.sparkContext._jvm.System.gc()


def with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``facts``, which have at most one row a ``key``; no key is too heavy for one task.

    The rows of a heavy key are dealt over several slices, each with a copy of
    the key's facts. ``rows`` are read twice, so they should be a stored table.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n"))
    limit = max(rows.count() // HEAVY_SHARE, 100)
    heavy = stored(counts.where(F.col("__n") > limit).select(key, F.ceil(F.col("__n") / limit).cast("int").alias("__slices")), "heavy-keys")
    if heavy.isEmpty():
        return rows.join(facts, key, "left")
    # Fewer than HEAVY_SHARE keys.
    heavy = F.broadcast(heavy)
    others = [F.col(f"`{c}`") for c in rows.columns if c != key]
    dealt = rows.join(heavy, key, "left").withColumn("__slice", F.coalesce(F.pmod(F.xxhash64(*others), "__slices"), F.lit(0)).cast("int")).drop("__slices")
    copied = facts.join(heavy, key, "left").withColumn("__slice", F.explode(F.sequence(F.lit(0), F.coalesce("__slices", F.lit(1)) - 1))).drop("__slices")
    return dealt.join(copied, [key, "__slice"], "left").drop("__slice")
