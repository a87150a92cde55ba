"""Model-input jobs keep their results in files, whatever the numbers of outcomes and opening codes."""

from __future__ import annotations

import pytest

from kingside.plans import modelling
from kingside.schema import RAW_GAMES_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty made-up games with two outcomes and twenty opening codes."""
    path = str(tmp_path_factory.mktemp("games"))
    rows = [
        {"id": f"g{i}", "rated": True, "turns": i, "winner": ("white", "black")[i % 2], "victory_status": "mate", "increment_code": "5+8",
         "white_rating": 1500, "black_rating": 1600, "opening_eco": f"A{i % 20:02}", "opening_ply": 4}
        for i in range(60)
    ]
    spark.createDataFrame(rows, RAW_GAMES_SCHEMA).write.parquet(f"{path}/games.parquet")
    return path


JOBS = [
    modelling.indexed_outcomes,
    modelling.decoded_outcomes,
    modelling.assembled_outcome_features,
    modelling.outcome_folds,
    modelling.held_out_outcomes,
    modelling.outcome_split,
]


@pytest.mark.parametrize("job", JOBS)
def test_results_can_be_written(spark, folder, tmp_path, job):
    result = job(spark, folder)
    result.write.parquet(f"{tmp_path}/result")
    written = spark.read.parquet(f"{tmp_path}/result")
    assert written.count() > 0 and sorted(map(tuple, written.collect())) == sorted(map(tuple, result.collect()))
