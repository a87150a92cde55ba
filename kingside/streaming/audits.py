"""Running aggregates of arriving games, kept in Spark's checkpointed state store.

The aggregation state lives in the checkpoint folder; after a stop the query
resumes from the last committed micro-batch, and a batch that was cut short
is replayed with the same input, so nothing is counted twice. Each batch
writes the complete current result as a new version of an append-only table;
readers take the newest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kingside.operators.distributions import category_counts
from kingside.operators.prepare import prepare_games
from kingside.operators.profiling import null_counts
from kingside.sources import versioned


def complete_table(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Write the whole result of a running aggregation as a new version after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not versioned.is_committed(batch.sparkSession, table_dir, batch_id):
            versioned.write_version(batch, table_dir, batch_id)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def running_target_counts(games: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Prepared games per composite outcome, updated as raw games arrive."""
    return complete_table(category_counts(prepare_games(games), "Target"), table_dir, checkpoint_dir, trigger)


def running_null_counts(games: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-column NULL counts of the raw games, updated as they arrive."""
    return complete_table(null_counts(games), table_dir, checkpoint_dir, trigger)


def current(spark, table_dir: str) -> DataFrame:
    """The newest committed result of a running aggregate."""
    return versioned.read_latest(spark, table_dir)
