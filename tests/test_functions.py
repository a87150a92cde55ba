"""Column expressions: composite labels, time-control parsing, lenient integers, key hashing."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from kingside.functions.columns import composite_label, epoch_millis, lenient_int, split_literal, token_at, uniform_hash
from kingside.operators.prepare import exclude_matching, prepare_games, with_time_control
from kingside.schema import PREPARED_COLUMNS, RAW_GAMES_SCHEMA

TIME_CONTROLS = [
    ("15+2", 15, 2),
    ("10", 10, None),
    ("+5", None, 5),
    ("x+3", None, 3),
    ("5+3+1", 5, 3),
    (" 7 + 1 ", 7, 1),
    ("1.5+0", 1, 0),
    ("99999999999+0", None, 0),
    ("", None, None),
    (None, None, None),
    ("15-10", None, None),
    ("５+5", None, 5),
    ("-3+1", -3, 1),
]


def test_time_control_parts(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TIME_CONTROLS)], "k int, increment_code string")
    got = {r.k: (r.fix_time, r.variable_time) for r in with_time_control(df).collect()}
    assert got == {i: (t[1], t[2]) for i, t in enumerate(TIME_CONTROLS)}


def test_split_keeps_empty_tokens_and_spaces(spark):
    df = spark.createDataFrame([("+5",), ("10",), ("",), (" 7 + 1 ",), ("5+3+1",), (None,)], "c string")
    got = [r.t for r in df.select(split_literal("c", "+").alias("t")).collect()]
    assert got == [["", "5"], ["10"], [""], [" 7 ", " 1 "], ["5", "3", "1"], None]
    second = [r.s for r in df.select(token_at(split_literal("c", "+"), 1).alias("s")).collect()]
    assert second == ["5", None, None, " 1 ", "3", None]


def test_lenient_int(spark):
    cases = {"15": 15, " 7 ": 7, "1.5": 1, "": None, "x": None, "99999999999": None, "15-10": None, "-0": 0, "1.": None, "\t12\n": 12}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_int("t").alias("v")).collect()}
    assert got == cases


def test_composite_label_skips_nulls(spark):
    df = spark.createDataFrame(
        [("white", "mate"), (None, "mate"), ("draw", None), (None, None), ("White ", "mate")], "winner string, victory_status string"
    )
    got = [r.t for r in df.select(composite_label("winner", "victory_status").alias("t")).collect()]
    assert got == ["white-mate", "mate", "draw", "", "White -mate"]


def test_prepare_removes_only_exact_draw_on_time(spark):
    rows = [
        ("a", "white", "mate", "10+0"),
        ("b", "draw", "outoftime", "10+0"),
        ("c", None, "mate", "10+0"),
        ("d", None, None, None),
        ("e", "Draw", "outoftime", "5+5"),
        ("f", "draw", "outoftime ", "5+5"),
    ]
    raw = spark.createDataFrame(rows, "id string, winner string, victory_status string, increment_code string")
    for f in RAW_GAMES_SCHEMA.fields:
        if f.name not in raw.columns:
            raw = raw.withColumn(f.name, F.lit(None).cast(f.dataType))
    prepared = prepare_games(raw.select(*[f.name for f in RAW_GAMES_SCHEMA.fields]))
    assert prepared.columns == PREPARED_COLUMNS
    got = {r.id: r.Target for r in prepared.collect()}
    assert got == {"a": "white-mate", "c": "mate", "d": "", "e": "Draw-outoftime", "f": "draw-outoftime "}
    kept = exclude_matching(raw, {"winner": "draw", "victory_status": "outoftime"})
    assert sorted(r.id for r in kept.collect()) == ["a", "c", "d", "e", "f"]


def test_uniform_hash_matches_md5_by_hand(spark):
    keys = ["abc", "0bl0awdp", "", "ü-key"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.u for r in df.select("k", uniform_hash("k", "split").alias("u")).collect()}
    for k in keys:
        digest = hashlib.md5(f"split:{k}".encode()).hexdigest()
        assert abs(got[k] - int(digest[:8], 16) / 2**32) < 1e-12
        assert 0.0 <= got[k] < 1.0


def test_epoch_millis_reads_seconds(spark):
    df = spark.createDataFrame([(1.5e9,), (1.5e12,), (None,)], "t double")
    assert [r.m for r in df.select(epoch_millis("t").alias("m")).collect()] == [1.5e12, 1.5e12, None]


def test_time_control_class_handles_huge_values(spark):
    from kingside.plans.exploration import time_control_class

    df = spark.createDataFrame([(2147483647, 2147483647), (0, 0), (1, 0), (3, 2), (10, 5), (30, 0), (None, 1)], "fix_time int, variable_time int")
    got = [r.c for r in df.select(time_control_class().alias("c")).collect()]
    assert got == ["classical", "ultrabullet", "bullet", "blitz", "rapid", "classical", None]


def test_only_ascii_white_space_may_follow_a_number(spark):
    df = spark.createDataFrame([("15",), ("15 \n",), ("15\u0085",), ("15\u2028",)], "t string")
    assert [r[0] for r in df.select(lenient_int("t")).collect()] == [15, 15, None, None]
