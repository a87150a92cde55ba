"""Preparing raw games: composite label, time-control numbers, column selection.

All of it is narrow (no shuffle): projections and filters that Catalyst
collapses into one scan stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from kingside.functions.columns import composite_label, lenient_int, split_literal, token_at
from kingside.schema import PREPARE_DROPPED

# The outcome treated as an outlier class and removed while preparing.
EXCLUDED_OUTCOMES = ("draw-outoftime",)


def with_composite_label(df: DataFrame, parts=("winner", "victory_status"), name="Target") -> DataFrame:
    """Add ``name``: the parts joined with '-', NULL parts skipped."""
    return df.withColumn(name, composite_label(*parts))


def with_time_control(
    df: DataFrame,
    source: str = "increment_code",
    names: tuple[str, str] = ("fix_time", "variable_time"),
    sep: str = "+",
) -> DataFrame:
    """Add base minutes and increment seconds parsed leniently from ``source``.

    Tokens 1 and 2 of the text split on the literal ``sep``; NULL when a token
    is absent or not an integer.
    """
    tokens = split_literal(source, sep)
    return df.withColumns({names[0]: lenient_int(token_at(tokens, 0)), names[1]: lenient_int(token_at(tokens, 1))})


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose ``column`` equals one of ``values`` exactly; NULLs stay."""
    return df.where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def exclude_matching(df: DataFrame, match: Mapping[str, str]) -> DataFrame:
    """Remove rows where every column in ``match`` equals its value exactly; NULLs stay."""
    cond = None
    for column, value in match.items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(~F.coalesce(cond, F.lit(False)))


def prepare_games(raw: DataFrame) -> DataFrame:
    """Prepared games: Target and the two time-control numbers added, five columns dropped,
    draws lost on time removed. Case and spaces in values are kept as stored."""
    labelled = with_time_control(with_composite_label(raw))
    return exclude_values(labelled.drop(*PREPARE_DROPPED), "Target", EXCLUDED_OUTCOMES)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns)


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep the numeric, non-boolean columns in table order."""
    keep = [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
    ]
    return df.select(*keep)


_WS = r"[ \t\n\x0B\f\r]"


def lenient_int_sql(expr: str) -> str:
    """The lenient integer rule as DuckDB SQL, for cross-checking in tests."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_WS}*-?[0-9]+(\\.[0-9]+)?{_WS}*') "
        f"THEN TRY_CAST(regexp_extract({expr}, '^{_WS}*(-?[0-9]+)', 1) AS INTEGER) END"
    )


# DuckDB: the prepared games, from a view named games.
PREPARED_GAMES_SQL = f"""
SELECT id, rated, turns, winner, white_id, white_rating, black_id, black_rating,
       opening_eco, opening_name, opening_ply,
       concat_ws('-', winner, victory_status) AS Target,
       {lenient_int_sql("string_split(increment_code, '+')[1]")} AS fix_time,
       {lenient_int_sql("string_split(increment_code, '+')[2]")} AS variable_time
FROM games
WHERE concat_ws('-', winner, victory_status) <> 'draw-outoftime'
"""
