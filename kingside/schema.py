"""Schemas and column lists of the games tables."""

from pyspark.sql import types as T

RAW_GAMES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("created_at", T.DoubleType()),
        T.StructField("last_move_at", T.DoubleType()),
        T.StructField("turns", T.IntegerType()),
        T.StructField("victory_status", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("increment_code", T.StringType()),
        T.StructField("white_id", T.StringType()),
        T.StructField("white_rating", T.IntegerType()),
        T.StructField("black_id", T.StringType()),
        T.StructField("black_rating", T.IntegerType()),
        T.StructField("moves", T.StringType()),
        T.StructField("opening_eco", T.StringType()),
        T.StructField("opening_name", T.StringType()),
        T.StructField("opening_ply", T.IntegerType()),
    ]
)

RAW_GAMES_COLUMNS = [f.name for f in RAW_GAMES_SCHEMA.fields]

# Columns removed while preparing: raw clocks, the second half of the label,
# the parsed time control and the move list.
PREPARE_DROPPED = ["created_at", "last_move_at", "victory_status", "increment_code", "moves"]

PREPARED_GAMES_SCHEMA = T.StructType(
    [f for f in RAW_GAMES_SCHEMA.fields if f.name not in PREPARE_DROPPED]
    + [
        T.StructField("Target", T.StringType()),
        T.StructField("fix_time", T.IntegerType()),
        T.StructField("variable_time", T.IntegerType()),
    ]
)

PREPARED_COLUMNS = [f.name for f in PREPARED_GAMES_SCHEMA.fields]

# The continuous columns of the prepared table, the inputs of the correlation matrix.
CONTINUOUS_COLUMNS = ["turns", "white_rating", "black_rating", "opening_ply", "fix_time", "variable_time"]

# Model input slots, in vector order.
FEATURE_SLOTS = [
    "rated",
    "turns",
    "white_rating",
    "black_rating",
    "opening_ply",
    "fix_time",
    "variable_time",
    "opening_eco_",
]

# Identifiers and free text never used as model inputs.
IDENTIFIER_COLUMNS = ["id", "white_id", "black_id", "opening_name"]
