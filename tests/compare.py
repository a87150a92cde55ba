"""Comparing a Spark result with a DuckDB result as multisets of rows, and counting the rows within its plan."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("games", "game_files", "game_revisions", "open_games")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{round(v, 6):.9g}") + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_df, columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]


def rows_made(result: DataFrame, operator: str) -> list[int]:
    """How many rows each operator of this name gave when ``result`` was last collected."""

    def below(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if "QueryStage" in name:
            return below(node.plan())
        own = [node.metrics().apply("numOutputRows").value()] if name.strip() == operator else []
        return own + [n for k in range(node.children().size()) for n in below(node.children().apply(k))]

    return below(result._jdf.queryExecution().executedPlan())
