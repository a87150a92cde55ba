"""Playing sessions per player over arriving games.

There is no limit on lateness: a late game may still extend a session or join two. So every start seen is kept in an
append-only table, and each batch finds the sessions of all of them. A stop between two batches loses nothing, and a
batch that was cut short is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kingside.functions.columns import epoch_millis
from kingside.plans.histories import normalized
from kingside.sources import versioned

#: The longest break within a session, in milliseconds.
BREAK = 60 * 60 * 1000


def starts(games: DataFrame) -> DataFrame:
    """(id, start, player) for both players of each game that has a start."""
    start = F.nanvl(epoch_millis("created_at"), F.lit(None).cast("double"))
    players = F.array(normalized("white_id"), normalized("black_id"))
    return games.select("id", start.alias("start"), F.explode(players).alias("player")).where("start is not null and player is not null")


def stretches(shown: DataFrame) -> DataFrame:
    """(player, stretch, first, last) of a player's ``starts`` within each stretch of BREAK; they always belong together."""
    return shown.groupBy("player", _stretch().alias("stretch")).agg(F.min("start").alias("first"), F.max("start").alias("last"))


def _stretch() -> Column:
    return F.floor(F.col("start") / BREAK)


def joined_sessions(shown: DataFrame) -> DataFrame:
    """(player, first_start, last_start, games) of each run of a player's ``starts`` without a longer break than BREAK.

    Only the stretches are put in order, so a very busy player has no more rows
    in one task than hours played.
    """
    in_order = Window.partitionBy("player").orderBy("stretch")
    goes_on = F.col("first") - F.lag("last").over(in_order) <= BREAK
    opened = stretches(shown).select("player", "stretch", F.when(goes_on, None).otherwise(F.col("first")).alias("opened"))
    found = opened.select("player", "stretch", F.last("opened", ignorenulls=True).over(in_order).alias("first_start"))
    return shown.withColumn("stretch", _stretch()).join(found, ["player", "stretch"]).groupBy("player", "first_start").agg(
        F.max("start").alias("last_start"), F.count_distinct("id").alias("games")
    )


def sessions(games: DataFrame) -> DataFrame:
    """The sessions of all players in raw games."""
    return joined_sessions(starts(games))


def running_sessions(games: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """All sessions so far, as a new version of the table after each batch of raw games."""
    seen = f"{table_dir.rstrip('/')}/_starts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versioned.is_committed(spark, table_dir, batch_id):
            return
        if not versioned.is_committed(spark, seen, batch_id):
            versioned.write_version(starts(batch), seen, batch_id)
        versioned.write_version(joined_sessions(versioned.read_versions(spark, seen, below=batch_id + 1)), table_dir, batch_id)

    writer = games.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
