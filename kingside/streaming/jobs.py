"""The streaming jobs run to completion over a table folder, returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kingside.plans.histories import normalized_sql
from kingside.schema import RAW_GAMES_SCHEMA
from kingside.session import new_output_dir
from kingside.streaming import audits, drops, sessions
from kingside.streaming.sources import table_stream

GAME_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_target_counts(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the games table and keep prepared-game counts per composite outcome."""
    out = output_dir or new_output_dir(spark, "stream_target_counts")
    q = audits.running_target_counts(table_stream(spark, folder, "games", RAW_GAMES_SCHEMA), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return audits.current(spark, f"{out}/table")


def stream_null_counts(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the games table and keep the per-column NULL audit."""
    out = output_dir or new_output_dir(spark, "stream_null_counts")
    q = audits.running_null_counts(table_stream(spark, folder, "games", RAW_GAMES_SCHEMA), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return audits.current(spark, f"{out}/table")


def stream_game_files(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the drops into the games and quarantine tables; returns the ingested games."""
    out = output_dir or new_output_dir(spark, "stream_game_files")
    q = drops.ingest_stream(table_stream(spark, folder, "game_files", GAME_FILES_SCHEMA), out, f"{out}/checkpoint")
    q.awaitTermination()
    return drops.ingested_games(spark, out)


def stream_hourly_outcomes(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the drops into hourly outcome counts with a one-day lateness limit."""
    out = output_dir or new_output_dir(spark, "stream_hourly_outcomes")
    q = drops.hourly_stream(table_stream(spark, folder, "game_files", GAME_FILES_SCHEMA), out, f"{out}/checkpoint")
    q.awaitTermination()
    return drops.hourly_result(spark, out)


def stream_player_sessions(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Stream the games table and keep every player's sessions of games without a long break."""
    out = output_dir or new_output_dir(spark, "stream_player_sessions")
    q = sessions.running_sessions(table_stream(spark, folder, "games", RAW_GAMES_SCHEMA), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return audits.current(spark, f"{out}/table")


PLAYER_SESSIONS_SQL = f"""
WITH g AS (
  SELECT DISTINCT id, CASE WHEN created_at < 1e11 THEN created_at * 1000 ELSE created_at END AS start,
         {normalized_sql("unnest([white_id, black_id])")} AS player
  FROM games WHERE NOT isnan(created_at)),
b AS (SELECT *, start - lag(start) OVER (PARTITION BY player ORDER BY start) > 3600000 AS breaks FROM g WHERE player IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE breaks) OVER (PARTITION BY player ORDER BY start) AS session FROM b)
SELECT player, min(start) AS first_start, max(start) AS last_start, count(DISTINCT id) AS games FROM s GROUP BY player, session
"""
