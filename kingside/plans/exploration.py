"""Exploration jobs over the games table: preparation, profiling and chart numbers.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kingside.functions.columns import composite_label, epoch_millis, lenient_int, split_literal, token_at
from kingside.operators import correlation, distributions, prepare, profiling
from kingside.operators.prepare import PREPARED_GAMES_SQL, lenient_int_sql
from kingside.schema import CONTINUOUS_COLUMNS, IDENTIFIER_COLUMNS, RAW_GAMES_COLUMNS
from kingside.sources.tables import read_table


def raw_games(spark: SparkSession, folder: str) -> DataFrame:
    """The raw games table of the folder."""
    return read_table(spark, folder, "games")


def prepared_games(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared games (composite label, time-control numbers, five columns dropped, draws on time removed)."""
    return prepare.prepare_games(raw_games(spark, folder))


def write_prepared_games(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Prepare the raw games, write the prepared table to its own folder and return it as read back."""
    from kingside.session import new_output_dir
    from kingside.sources.sink import read_result, write_result

    out = output_dir or new_output_dir(spark, "prepared_games")
    write_result(prepared_games(spark, folder), out)
    return read_result(spark, out)


# ---------------------------------------------------------------- scalar columns


def composite_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's winner and victory status joined into the composite outcome label."""
    g = raw_games(spark, folder)
    return g.select("id", "winner", "victory_status", composite_label("winner", "victory_status").alias("Target"))


COMPOSITE_LABEL_SQL = "SELECT id, winner, victory_status, concat_ws('-', winner, victory_status) AS Target FROM games"


def split_time_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Each time control cut at every literal '+', empty and spaced tokens kept."""
    g = raw_games(spark, folder)
    return g.select("id", "increment_code", split_literal("increment_code", "+").alias("tokens"))


SPLIT_FIELD_SQL = "SELECT id, increment_code, string_split(increment_code, '+') AS tokens FROM games"


def time_control_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The first and second time-control tokens, NULL where absent."""
    g = raw_games(spark, folder)
    tokens = split_literal("increment_code", "+")
    return g.select("id", token_at(tokens, 0).alias("first_token"), token_at(tokens, 1).alias("second_token"))


ARRAY_ELEMENT_SQL = """
SELECT id, string_split(increment_code, '+')[1] AS first_token,
       string_split(increment_code, '+')[2] AS second_token
FROM games
"""


def time_control_token_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row per time-control token with its lenient integer value."""
    g = raw_games(spark, folder)
    exploded = g.select("id", F.posexplode(split_literal("increment_code", "+")).alias("pos", "token"))
    return exploded.select("id", (F.col("pos") + 1).cast("int").alias("position"), "token", lenient_int("token").alias("value"))


LENIENT_INT_CAST_SQL = f"""
SELECT id, CAST(position AS INTEGER) AS position, token, {lenient_int_sql("token")} AS value
FROM (SELECT id, unnest(string_split(increment_code, '+')) AS token,
             generate_subscripts(string_split(increment_code, '+'), 1) AS position
      FROM games WHERE increment_code IS NOT NULL)
"""


def time_control_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Base minutes and increment seconds parsed leniently from each time control."""
    g = raw_games(spark, folder)
    return prepare.with_time_control(g.select("id", "increment_code"))


TIME_CONTROL_PARTS_SQL = f"""
SELECT id, increment_code,
       {lenient_int_sql("string_split(increment_code, '+')[1]")} AS fix_time,
       {lenient_int_sql("string_split(increment_code, '+')[2]")} AS variable_time
FROM games
"""

# ---------------------------------------------------------------- preparation

PREPARE_GAMES_SQL = PREPARED_GAMES_SQL


def excluded_draws_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """The raw games without draws lost on time (exact match; NULLs stay)."""
    return prepare.exclude_matching(raw_games(spark, folder), {"winner": "draw", "victory_status": "outoftime"})


EXCLUDE_CLASS_SQL = """
SELECT * FROM games
WHERE NOT coalesce(winner = 'draw' AND victory_status = 'outoftime', false)
"""


def outcome_model_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games without identifiers, free text and the winner (it would leak the label)."""
    return prepare.drop_columns(prepared_games(spark, folder), [*IDENTIFIER_COLUMNS, "winner"])


DROP_COLUMNS_SQL = f"""
SELECT rated, turns, white_rating, black_rating, opening_eco, opening_ply, Target, fix_time, variable_time
FROM ({PREPARED_GAMES_SQL})
"""


def continuous_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric, non-boolean prepared columns: the inputs of the correlation matrix."""
    return prepare.numeric_columns(prepared_games(spark, folder))


NUMERIC_COLUMNS_SQL = f"""
SELECT turns, white_rating, black_rating, opening_ply, fix_time, variable_time FROM ({PREPARED_GAMES_SQL})
"""


def rating_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Turns, both ratings and the opening length of every raw game."""
    return prepare.select_columns(raw_games(spark, folder), ["turns", "white_rating", "black_rating", "opening_ply"])


SELECT_COLUMNS_SQL = "SELECT turns, white_rating, black_rating, opening_ply FROM games"

# ---------------------------------------------------------------- profiling


def games_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: NULLs per raw games column."""
    return profiling.null_counts(raw_games(spark, folder))


NULL_COUNTS_SQL = "SELECT " + ", ".join(f"CAST(count(*) - count({c}) AS BIGINT) AS {c}" for c in RAW_GAMES_COLUMNS) + " FROM games"


def games_null_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw game, which columns are NULL."""
    return profiling.null_flags(raw_games(spark, folder), key="id")


NULL_FLAGS_SQL = "SELECT id, " + ", ".join(f"{c} IS NULL AS {c}_null" for c in RAW_GAMES_COLUMNS if c != "id") + " FROM games"


def games_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and short type names of the raw games table; reads no rows."""
    return profiling.schema_report(spark, raw_games(spark, folder))


def games_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Typed count, mean, sample stddev, min and max of every non-boolean raw column."""
    return profiling.summary_stats(raw_games(spark, folder))


def _summary_sql() -> str:
    numeric = ["created_at", "last_move_at", "turns", "white_rating", "black_rating", "opening_ply"]
    parts = []
    for c in RAW_GAMES_COLUMNS:
        if c == "rated":
            continue
        if c in numeric:
            parts.append(
                f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, "
                f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
                f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM games"
            )
        else:
            parts.append(
                f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
                f"NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
                f"min({c} COLLATE \"binary\") AS min_text, max({c} COLLATE \"binary\") AS max_text FROM games"
            )
    return "\nUNION ALL\n".join(parts)


SUMMARY_STATS_SQL = _summary_sql()


def games_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 15 raw games by id, then last move, turns and white rating (NULL first)."""
    return profiling.preview_rows(raw_games(spark, folder), ["id", "last_move_at", "turns", "white_rating"], n=15)


PREVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id, last_move_at NULLS FIRST, turns NULLS FIRST, white_rating NULLS FIRST) AS INTEGER) AS position, *
  FROM games) WHERE position <= 15
"""


def repeated_game_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids occurring in more than one row, with row and distinct-version counts."""
    return profiling.repeated_keys(raw_games(spark, folder), key="id")


REPEATED_GAME_IDS_SQL = """
SELECT id, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS c FROM games GROUP BY ALL) GROUP BY id HAVING sum(c) >= 2
"""

# ---------------------------------------------------------------- distributions


def winner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games per winner value as stored."""
    return distributions.category_counts(prepared_games(spark, folder), "winner")


WINNER_COUNTS_SQL = f"SELECT winner, CAST(count(*) AS BIGINT) AS n FROM ({PREPARED_GAMES_SQL}) GROUP BY winner"


def target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games per composite outcome as stored."""
    return distributions.category_counts(prepared_games(spark, folder), "Target")


TARGET_COUNTS_SQL = f"SELECT Target, CAST(count(*) AS BIGINT) AS n FROM ({PREPARED_GAMES_SQL}) GROUP BY Target"


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """How do games end, and how often: each composite outcome's count and percentage."""
    return distributions.category_share(prepared_games(spark, folder), "Target")


CLASS_SHARE_SQL = f"""
SELECT Target, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({PREPARED_GAMES_SQL}) GROUP BY Target
"""


def opening_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Opening codes ranked by their share of prepared games."""
    return distributions.ranked_frequency(prepared_games(spark, folder), "opening_eco")


OPENING_FREQUENCY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, opening_eco COLLATE "binary") AS INTEGER) AS rank, opening_eco, n,
       100.0 * n / sum(n) OVER () AS pct
FROM (SELECT opening_eco, CAST(count(*) AS BIGINT) AS n FROM ({PREPARED_GAMES_SQL})
      WHERE opening_eco IS NOT NULL GROUP BY opening_eco)
"""


def pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of the six continuous prepared columns."""
    return correlation.pearson_matrix(prepared_games(spark, folder), CONTINUOUS_COLUMNS)


def _pearson_sql() -> str:
    parts = []
    for a in CONTINUOUS_COLUMNS:
        for b in CONTINUOUS_COLUMNS:
            if a == b:
                r = "1.0::DOUBLE"
            else:
                r = (
                    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            source = "(SELECT 1)" if a == b else "p"
            parts.append(f"SELECT '{a}' AS col_x, '{b}' AS col_y, {r} AS r FROM {source}")
    return f"WITH p AS ({PREPARED_GAMES_SQL})\n" + "\nUNION ALL\n".join(parts)


PEARSON_MATRIX_SQL = _pearson_sql()


def _box_sql(groups: str, measures: list[str], with_mean: bool) -> str:
    melt = "\nUNION ALL\n".join(f"SELECT '{m}' AS measure, {groups}, {m} AS value FROM p" for m in measures)
    mean = ", avg(value)::DOUBLE AS mean" if with_mean else ""
    mean_out = ", s.mean" if with_mean else ""
    return f"""
WITH p AS ({PREPARED_GAMES_SQL}),
l AS ({melt}),
s AS (SELECT measure, {groups}, CAST(count(value) AS BIGINT) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3{mean}
      FROM l GROUP BY ALL)
SELECT s.measure, s.{groups}, s.n, s.q1, s.median, s.q3,
       least(s.q1, min(l.value) FILTER (WHERE l.value >= s.q1 - 1.5 * (s.q3 - s.q1)))::DOUBLE AS lower_whisker,
       greatest(s.q3, max(l.value) FILTER (WHERE l.value <= s.q3 + 1.5 * (s.q3 - s.q1)))::DOUBLE AS upper_whisker{mean_out}
FROM s JOIN l ON s.measure = l.measure AND s.{groups} IS NOT DISTINCT FROM l.{groups}
GROUP BY s.measure, s.{groups}, s.n, s.q1, s.median, s.q3{mean_out}
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of base and increment time per composite outcome."""
    return distributions.box_summary(prepared_games(spark, folder), ["Target"], ["fix_time", "variable_time"]).select(
        "measure", "Target", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "mean"
    )


BOX_STATS_SQL = _box_sql("Target", ["fix_time", "variable_time"], with_mean=True)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared games whose base or increment time lies beyond their outcome's whiskers."""
    return distributions.box_outliers(prepared_games(spark, folder), ["Target"], ["fix_time", "variable_time"])


BOX_OUTLIERS_SQL = f"""
WITH b AS ({BOX_STATS_SQL}),
p AS ({PREPARED_GAMES_SQL}),
l AS (SELECT 'fix_time' AS measure, Target, id, fix_time AS value FROM p
      UNION ALL SELECT 'variable_time', Target, id, variable_time FROM p)
SELECT l.measure, l.Target, l.id, l.value FROM l JOIN b ON l.measure = b.measure AND l.Target = b.Target
WHERE l.value < b.q1 - 1.5 * (b.q3 - b.q1) OR l.value > b.q3 + 1.5 * (b.q3 - b.q1)
"""


def rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and whiskers of both ratings per opening length."""
    out = distributions.box_summary(
        prepared_games(spark, folder), ["opening_ply"], ["white_rating", "black_rating"], with_mean=False
    )
    return out.select("measure", "opening_ply", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


RATING_QUARTILES_SQL = _box_sql("opening_ply", ["white_rating", "black_rating"], with_mean=False)


def rating_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of both ratings per opening length, 100 points each."""
    return distributions.kernel_density(prepared_games(spark, folder), ["opening_ply"], ["white_rating", "black_rating"]).select(
        "measure", "opening_ply", "point", "x", "density"
    )


GROUPED_DENSITY_SQL = f"""
WITH p AS ({PREPARED_GAMES_SQL}),
l AS (SELECT 'white_rating' AS measure, opening_ply, white_rating::DOUBLE AS v FROM p WHERE white_rating IS NOT NULL
      UNION ALL SELECT 'black_rating', opening_ply, black_rating::DOUBLE FROM p WHERE black_rating IS NOT NULL),
s AS (SELECT measure, opening_ply, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM l GROUP BY ALL HAVING count(*) >= 2 AND max(v) > min(v)),
g AS (SELECT s.*, i AS point, (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99.0 AS x
      FROM s, range(100) t(i))
SELECT g.measure, g.opening_ply, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - l.v) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN l ON g.measure = l.measure AND g.opening_ply IS NOT DISTINCT FROM l.opening_ply
GROUP BY g.measure, g.opening_ply, g.point, g.x, g.n, g.h
"""


def approx_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of both ratings per opening length within 1% rank error, exact counts."""
    return distributions.approx_quartiles(prepared_games(spark, folder), ["opening_ply"], ["white_rating", "black_rating"])


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of base and increment time per outcome within 1% rank error, exact counts and means."""
    return distributions.approx_quartiles(
        prepared_games(spark, folder), ["Target"], ["fix_time", "variable_time"], with_mean=True
    )


def approx_opening_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Opening codes holding at least 1% of prepared games, with their counts."""
    return distributions.heavy_hitters(prepared_games(spark, folder), "opening_eco", min_share=0.01)


def monthly_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct player accounts per UTC month of the game start."""
    g = raw_games(spark, folder)
    return distributions.monthly_distinct(g, epoch_millis("created_at"), ["white_id", "black_id"])


# ---------------------------------------------------------------- outcome reports


def opening_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per opening code: games, and the share won by white, won by black and drawn.

    Shares are over the code's games with a winner of exactly 'white', 'black'
    or 'draw'; other spellings and NULL winners count in ``games`` only.
    """
    return distributions.outcome_shares(prepared_games(spark, folder), "opening_eco")


OPENING_OUTCOMES_SQL = f"""
SELECT opening_eco, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) AS BIGINT) AS decided,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'white') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS white_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'black') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS black_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'draw') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS draw_share
FROM ({PREPARED_GAMES_SQL}) WHERE opening_eco IS NOT NULL GROUP BY opening_eco
"""


def rating_gap_outcomes(spark: SparkSession, folder: str, bucket: int = 100) -> DataFrame:
    """Outcome shares per rating-gap bucket (white minus black, ``bucket`` points wide).

    The calibration table behind the rating-gap stand-in prediction: how often
    the higher-rated side actually wins at each gap.
    """
    prepared = prepared_games(spark, folder).where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    gap = (F.floor((F.col("white_rating") - F.col("black_rating")) / F.lit(bucket)) * bucket).cast("int")
    return distributions.outcome_shares(prepared.withColumn("gap_from", gap), "gap_from", keep_null=False)


RATING_GAP_OUTCOMES_SQL = f"""
SELECT CAST(floor((white_rating - black_rating) / 100) * 100 AS INTEGER) AS gap_from, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) AS BIGINT) AS decided,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'white') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS white_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'black') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS black_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'draw') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS draw_share
FROM ({PREPARED_GAMES_SQL}) WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY 1
"""


def player_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins, losses, draws and rating range of every player account per month."""
    g = raw_games(spark, folder)
    return distributions.player_activity(g, epoch_millis("created_at"))


PLAYER_ACTIVITY_SQL = """
WITH g AS (
  SELECT strftime(to_timestamp((CASE WHEN created_at < 1e11 THEN created_at * 1000 ELSE created_at END) / 1000.0), '%Y-%m') AS month,
         winner, white_id, black_id, white_rating, black_rating
  FROM games WHERE created_at IS NOT NULL),
s AS (SELECT white_id AS player, month, 'white' AS side, white_rating AS rating, winner FROM g
      UNION ALL SELECT black_id, month, 'black', black_rating, winner FROM g)
SELECT player, month, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE winner = side) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE winner = CASE WHEN side = 'white' THEN 'black' ELSE 'white' END) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE winner = 'draw') AS BIGINT) AS draws,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM s WHERE player IS NOT NULL GROUP BY player, month
"""


# Time-control classes by estimated game length in seconds (base + 40 x increment),
# upper bounds exclusive, as the Lichess server classifies games.
TIME_CONTROL_CLASSES = [("ultrabullet", 30), ("bullet", 180), ("blitz", 480), ("rapid", 1500)]
SLOWEST_CLASS = "classical"


def time_control_class() -> F.Column:
    """The class of a prepared game's time control; NULL when a part is missing or malformed."""
    length = F.col("fix_time").cast("long") * 60 + F.col("variable_time").cast("long") * 40
    out = None
    for name, bound in TIME_CONTROL_CLASSES:
        out = F.when(length < bound, F.lit(name)) if out is None else out.when(length < bound, F.lit(name))
    return F.when(length.isNotNull(), out.otherwise(F.lit(SLOWEST_CLASS)))


def time_control_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Games and outcome shares per time-control class (NULL: time control not readable)."""
    prepared = prepared_games(spark, folder).withColumn("time_class", time_control_class())
    return distributions.outcome_shares(prepared, "time_class", keep_null=True)


TIME_CONTROL_OUTCOMES_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN CAST(fix_time AS BIGINT) * 60 + CAST(variable_time AS BIGINT) * 40 IS NULL THEN NULL
                 WHEN CAST(fix_time AS BIGINT) * 60 + CAST(variable_time AS BIGINT) * 40 < 30 THEN 'ultrabullet'
                 WHEN CAST(fix_time AS BIGINT) * 60 + CAST(variable_time AS BIGINT) * 40 < 180 THEN 'bullet'
                 WHEN CAST(fix_time AS BIGINT) * 60 + CAST(variable_time AS BIGINT) * 40 < 480 THEN 'blitz'
                 WHEN CAST(fix_time AS BIGINT) * 60 + CAST(variable_time AS BIGINT) * 40 < 1500 THEN 'rapid'
                 ELSE 'classical' END AS time_class
  FROM ({PREPARED_GAMES_SQL}))
SELECT time_class, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) AS BIGINT) AS decided,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'white') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS white_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'black') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS black_share,
       CASE WHEN count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) > 0 THEN
         count(*) FILTER (WHERE winner = 'draw') / count(*) FILTER (WHERE winner IN ('white', 'black', 'draw')) END AS draw_share
FROM p GROUP BY time_class
"""
