"""Merging corrections and annulments into the games table (an upsert keyed by game id).

Games are reduced to one row per id once, when they are stored. Revisions, a
few percent of the games, are reduced per game on their own and joined with the
games that they name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields a correction may set; a NULL new value leaves the field unchanged.
CORRECTABLE = ("winner", "victory_status", "turns", "white_rating", "black_rating")


def latest_version(games: DataFrame, key: str = "id", order: Sequence[str] = ("last_move_at", "turns", "white_rating")) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (NULL lowest).

    Rows tied on ``order`` are told apart by the remaining columns in table
    order, so the choice is repeatable rather than arbitrary.
    """
    rest = [c for c in games.columns if c != key and c not in order]
    best = games.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return best.select(key, "_row.*").select(*games.columns)


def revision_summary(
    revisions: DataFrame,
    key: str = "game_id",
    fields: Sequence[str] = CORRECTABLE,
) -> DataFrame:
    """Per game: the last non-NULL value of each field over its corrections, whether it was
    annulled, and the number of distinct corrections.

    Deliveries repeated under one revision_id count once. Corrections are
    ordered by (revised_at, revision_id); actions other than 'correct' and
    'annul' (exact match) are ignored.
    """
    distinct = revisions.dropDuplicates(["revision_id"])
    order = F.struct("revised_at", "revision_id")
    is_correct = F.col("action") == "correct"
    aggs = [
        F.max(F.col("action") == "annul").alias("_annulled"),
        F.count_distinct(F.when(is_correct, F.col("revision_id"))).alias("revisions"),
    ]
    for f in fields:
        has = is_correct & F.col(f).isNotNull()
        aggs.append(F.max_by(F.when(has, F.col(f)), F.when(has, order)).alias(f"_new_{f}"))
    return distinct.groupBy(F.col(key).alias("_key")).agg(*aggs)


def revise(games: DataFrame, revisions: DataFrame, key: str = "id", fields: Sequence[str] = CORRECTABLE) -> DataFrame:
    """Games (one row per id) with their corrections, the number of these as ``revisions``, and ``annulled``.

    Revisions of ids not in ``games`` are ignored; ids match exactly.
    """
    merged = games.join(revision_summary(revisions, fields=fields), F.col(key) == F.col("_key"), "left")
    values = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in games.columns]
    revised = F.coalesce(F.col("revisions"), F.lit(0)).cast("int")
    return merged.select(*values, revised.alias("revisions"), F.coalesce("_annulled", F.lit(False)).alias("annulled"))
