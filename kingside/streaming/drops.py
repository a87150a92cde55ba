"""Incremental ingest of CSV drops and hourly outcome counts with a one-day lateness limit.

Both jobs run per micro-batch (``foreachBatch``) and keep their progress in
append-only versioned tables (see ``kingside.sources.versioned``) whose
version is the batch id, next to Spark's own offset checkpoint:

* a batch whose paths version is already committed was completed before a
  restart and is skipped, so nothing is written twice; a batch that failed
  half-way left only uncommitted folders, which readers ignore, and is redone;
* what a batch reads of earlier progress (paths already ingested, running
  counts, the largest event time seen) comes from committed versions with a
  smaller batch id only, so a replay sees exactly what the first attempt saw.

Drops are expected to arrive in the order they were written; inside a batch
they are taken in (written_at, file_id) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kingside.functions.columns import epoch_millis
from kingside.plans.ingest import ingest, ingested
from kingside.session import cut_lineage
from kingside.sources import drops, versioned

HOUR_MS = 3_600_000
LATENESS_MS = 24 * HOUR_MS


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of drops into the games and quarantine tables (version = batch id)."""
    ingest(batch, out_dir, version=batch_id)


def ingest_stream(drop_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append accepted records to ``<out_dir>/games`` and rejects to ``<out_dir>/quarantine`` as drops land."""
    writer = drop_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, batch_id, out_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingested_games(spark: SparkSession, out_dir: str) -> DataFrame:
    return ingested(spark, out_dir)[0]


def _event_millis(created_at: Column) -> Column:
    return epoch_millis(created_at)


def hourly_counts(files: DataFrame, previous_max: float | None) -> tuple[DataFrame, DataFrame]:
    """(counts by (window_start_ms, winner), largest event time) for distinct drops processed one file at a time.

    Before each file the limit W is the largest event time of all earlier
    files (including ``previous_max`` from earlier batches) minus one day; a
    record whose one-hour window ends at or before W is late and dropped. The
    running maximum goes over whole days first, then over the files of each day.
    """
    accepted, _ = drops.split_parsed(drops.typed(drops.records(files)))
    events = accepted.select("file_id", "winner", _event_millis(F.col("created_at")).alias("t")).where(F.col("t").isNotNull())
    events = cut_lineage(events)
    per_file = files.select("file_id", "written_at").join(
        events.groupBy("file_id").agg(F.max("t").alias("file_max")), on="file_id", how="left"
    )
    per_file = per_file.withColumn("day", F.date_trunc("DAY", "written_at"))
    days = per_file.groupBy("day").agg(F.max("file_max").alias("day_max"))
    earlier_days = F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    earlier_files = F.max("file_max").over(Window.partitionBy("day").orderBy("written_at", "file_id").rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest("in_day", "before_day", F.lit(previous_max).cast("double"))
    limits = (
        per_file.withColumn("in_day", earlier_files)
        .join(days.select("day", earlier_days.alias("before_day")), "day")
        .select("file_id", (before - F.lit(LATENESS_MS)).alias("limit"))
    )
    start = F.floor(F.col("t") / HOUR_MS) * HOUR_MS
    on_time = events.join(limits, on="file_id").where(
        F.col("limit").isNull() | (start + HOUR_MS > F.col("limit"))
    )
    counts = on_time.groupBy(start.cast("long").alias("window_start_ms"), "winner").agg(F.count(F.lit(1)).alias("n"))
    newest = events.agg(F.max("t").alias("t")).first()["t"]
    if previous_max is not None and (newest is None or previous_max > newest):
        newest = previous_max
    return counts, newest


def hourly_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Fold one micro-batch of drops into the running hourly counts.

    State (counts, largest event time, paths seen) is versioned by batch id;
    the paths version is written last and marks the batch as done, so a
    replayed batch is skipped and a half-written one is redone.
    """
    spark = batch.sparkSession
    paths = f"{out_dir}/paths"
    if versioned.is_committed(spark, paths, batch_id):
        return
    last = versioned.last_version(spark, paths, below=batch_id)
    fresh = drops.first_deliveries(batch)
    if last is not None:
        seen = versioned.read_versions(spark, paths, below=batch_id)
        fresh = fresh.join(seen.select("path"), on="path", how="left_anti")
    fresh = cut_lineage(fresh)
    previous_max, prior = None, None
    if last is not None:
        row = versioned.read_latest(spark, f"{out_dir}/watermark", last).first()
        previous_max = row["max_event_ms"] if row else None
        prior = versioned.read_latest(spark, f"{out_dir}/counts", last)
    counts, newest = hourly_counts(fresh, previous_max)
    if prior is not None:
        counts = prior.unionByName(counts).groupBy("window_start_ms", "winner").agg(F.sum("n").alias("n"))
    versioned.write_version(counts, f"{out_dir}/counts", batch_id)
    versioned.write_version(spark.createDataFrame([(newest,)], "max_event_ms double"), f"{out_dir}/watermark", batch_id)
    versioned.write_version(fresh.select("path", "file_id", "written_at"), paths, batch_id)


def hourly_stream(drop_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    writer = drop_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: hourly_batch(batch, batch_id, out_dir)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running counts: (window_start, winner, n)."""
    latest = versioned.read_latest(spark, f"{out_dir}/counts", versioned.last_version(spark, f"{out_dir}/paths"))
    return latest.select(F.timestamp_millis(F.col("window_start_ms")).alias("window_start"), "winner", F.col("n").cast("bigint").alias("n"))
