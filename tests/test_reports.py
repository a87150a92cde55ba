"""Reports and forecasts whose results SQL can't state: laws, small examples and exact counterparts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kingside.plans import forecast
from kingside.schema import RAW_GAMES_SCHEMA
from kingside.streaming import sessions


def games(spark, rows):
    """Raw games from dicts of the columns that matter."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_GAMES_SCHEMA) for r in rows], RAW_GAMES_SCHEMA)


def test_forecasts_are_chances_and_beat_the_largest_class(spark, data_root):
    found = forecast.forecast_winner(spark, f"{data_root}/sf0.01").toPandas()
    chances = found[["p_white", "p_black", "p_draw"]].to_numpy()
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-6) and chances.min() >= 0
    assert ([("white", "black", "draw")[i] for i in chances.argmax(axis=1)] == found.predicted).all()
    assert (found.actual == found.predicted).mean() > found.actual.value_counts(normalize=True).max()


def test_games_are_cut_at_an_exact_rank(spark):
    rows = [(f"g{i}", float(i // 3) * 40_000_000) for i in range(101)]
    df = spark.createDataFrame(rows, "id string, start double")
    for share in (0.0, 0.3, 0.7, 1.0):
        earlier = {r.id for r in df.where(forecast.before_cut(df, share)).collect()}
        assert earlier == {i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))[: int(101 * share)]}


def test_forecast_without_earlier_games(spark, scratch):
    one = games(spark, [{"id": "a", "created_at": 1.6e12, "winner": "white"}])
    row = forecast.forecast(one, f"{scratch}/one-forecast").first()
    assert (row.id, row.actual) == ("a", "white") and abs(row.p_white - 1 / 3) < 1e-9


@pytest.mark.parametrize(("starts", "expected"), [((0, 50, 110, 180), [3, 1]), ((0, 60, 60.001), [3]), ((0, 60.01), [1, 1])])
def test_session_breaks(spark, starts, expected):
    rows = [{"id": f"g{i}", "created_at": 1.6e12 + m * 60_000, "white_id": " Ann", "black_id": None} for i, m in enumerate(starts)]
    found = sessions.sessions(games(spark, rows + rows)).orderBy("first_start").collect()
    assert [r.games for r in found] == expected and {r.player for r in found} == {"ann"}


def test_busy_players_have_one_row_an_hour_to_put_in_order(spark):
    minute = F.col("id") + F.when(F.col("id") >= 1500, 61).otherwise(0)
    busy = spark.range(3000).select(F.col("id").cast("string").alias("id"), (1.6e12 + minute * 60_000).alias("start"), F.lit("ann").alias("player"))
    assert sessions.stretches(busy).count() <= 3061 // 60 + 2
    found = sessions.joined_sessions(busy.union(busy)).orderBy("first_start").collect()
    assert [(r.first_start, r.last_start, r.games) for r in found] == [(1.6e12, 1.6e12 + 1499 * 60_000, 1500), (1.6e12 + 1561 * 60_000, 1.6e12 + 3060 * 60_000, 1500)]
