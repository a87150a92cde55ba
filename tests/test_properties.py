"""Property tests against plain-Python statements of the same rules, and plan checks."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kingside.functions.columns import composite_label, lenient_int, split_literal, token_at

WS = " \t\n\x0b\f\r"


def python_lenient_int(text):
    if text is None:
        return None
    core = text.strip(WS)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", core):
        return None
    value = int(core.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


tokens = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. x５\t", max_size=12),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(tokens, min_size=1, max_size=120))
def test_time_control_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, c string")
    parts = split_literal("c", "+")
    got = df.select("k", lenient_int(token_at(parts, 0)).alias("a"), lenient_int(token_at(parts, 1)).alias("b"), lenient_int("c").alias("w")).collect()
    for r in got:
        v = values[r.k]
        toks = None if v is None else v.split("+")
        assert r.a == (python_lenient_int(toks[0]) if toks else None)
        assert r.b == (python_lenient_int(toks[1]) if toks and len(toks) > 1 else None)
        assert r.w == python_lenient_int(v)


labels = st.one_of(st.none(), st.text(alphabet="abW -é", max_size=6))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(labels, labels), min_size=1, max_size=60))
def test_composite_label_rule(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "k int, a string, b string")
    for r in df.select("k", composite_label("a", "b").alias("t")).collect():
        a, b = pairs[r.k]
        assert r.t == "-".join(x for x in (a, b) if x is not None)
