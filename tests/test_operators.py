"""Operators on small tables that pin down the edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kingside.operators import distributions, encoding, sampling


@pytest.mark.parametrize(
    "values, quartiles, whiskers, mean, outliers",
    [
        ([1, 2, 3, 4, 5, 100], (2.25, 3.5, 4.75), (1.0, 5.0), 19.166667, [100]),
        ([0, 0, 0, 100], (0.0, 0.0, 25.0), (0.0, 25.0), 25.0, [100]),
    ],
)
def test_box_summary(spark, values, quartiles, whiskers, mean, outliers):
    df = spark.createDataFrame([(f"r{i}", "g", v) for i, v in enumerate(values)], "id string, grp string, x int")
    row = distributions.box_summary(df, ["grp"], ["x"]).first()
    assert (row.q1, row.median, row.q3) == pytest.approx(quartiles)
    assert (row.lower_whisker, row.upper_whisker) == pytest.approx(whiskers)
    assert row.mean == pytest.approx(mean, abs=1e-6)
    got = [r.value for r in distributions.box_outliers(df, ["grp"], ["x"]).collect()]
    assert got == outliers


def test_box_summary_group_without_values(spark):
    df = spark.createDataFrame([("a", "g", None), ("b", "h", 4)], "id string, grp string, x int")
    rows = {r.grp: r for r in distributions.box_summary(df, ["grp"], ["x"]).collect()}
    assert rows["g"].n == 0 and rows["g"].q1 is None and rows["g"].mean is None
    assert rows["h"].n == 1 and rows["h"].q1 == 4.0


def test_kernel_density_example(spark):
    df = spark.createDataFrame([("g", v) for v in [1.0, 2.0, 2.0, 5.0]] + [("one", 3.0), ("flat", 2.0), ("flat", 2.0)], "grp string, x double")
    dens = distributions.kernel_density(df, ["grp"], ["x"])
    assert {r.grp for r in dens.select("grp").distinct().collect()} == {"g"}
    pts = dens.orderBy("point").collect()
    assert len(pts) == 100
    h = 1.312649
    assert pts[0].x == pytest.approx(1 - 2 * h, abs=1e-5) and pts[-1].x == pytest.approx(5 + 2 * h, abs=1e-5)

    def f(x):
        return sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in [1, 2, 2, 5]) / (4 * h * math.sqrt(2 * math.pi))

    assert f(2.0) == pytest.approx(0.214382, abs=1e-6)
    for p in pts:
        assert p.density == pytest.approx(f(p.x), rel=1e-5)


def test_category_dictionary_ties_and_nulls(spark):
    rows = [("b", "x"), ("b", None), ("a", "y"), ("a", "y"), ("c", "x"), (None, "y")]
    df = spark.createDataFrame(rows, "p string, q string")
    d = {(r.column_name, r.value): (r.idx, r.n) for r in encoding.category_dictionary(df, ["p", "q"]).collect()}
    assert d == {("p", "a"): (0, 2), ("p", "b"): (1, 2), ("p", "c"): (2, 1), ("q", "y"): (0, 3), ("q", "x"): (1, 2)}
    model, _, labels = encoding.fit_indexer(df, ["p", "q"])
    assert labels == [["a", "b", "c"], ["y", "x"]]
    assert model.transform(df).count() == 4


def test_except_distinct_is_a_set_difference(spark):
    all_rows = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "x int")
    train = spark.createDataFrame([(1,)], "x int")
    assert sorted(r.x for r in sampling.except_distinct(all_rows, train, ["x"]).collect()) == [2, 3]


def test_split_keeps_ids_together_and_ignores_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("k"), (F.col("id") % 700).cast("string")).alias("id"), (F.col("id") % 3).cast("string").alias("c"))
    a = sampling.stratified_sample(df, "c", 0.7)
    b = sampling.stratified_sample(df.repartition(7), "c", 0.7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept_ids = {r.id for r in a.collect()}
    assert all((r.id in kept_ids) for r in df.where(F.col("id").isin(list(kept_ids))).collect())
    share = a.count() / df.count()
    assert 0.6 < share < 0.8
    none = sampling.stratified_sample(df, "c", {"0": 0.7})
    assert {r.c for r in none.select("c").distinct().collect()} <= {"0"}
    folds = sampling.with_folds(df, 5).groupBy("id").agg(F.count_distinct("fold").alias("k"))
    assert folds.where("k > 1").count() == 0


PAIRS = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (1, 0), (1, 3), (2, 0), (2, 1)]


def test_heavy_hitters_and_approx_quartiles(spark):
    df = spark.range(10000).select(F.when(F.col("id") < 3000, "hot").otherwise(F.concat(F.lit("c"), (F.col("id") % 500).cast("string"))).alias("k"), F.col("id").cast("int").alias("v"))
    hh = {r.k: r.n_estimate for r in distributions.heavy_hitters(df, "k", 0.01).collect()}
    assert hh == {"hot": 3000}
    q = distributions.approx_quartiles(df.withColumn("g", F.lit(1)), ["g"], ["v"]).first()
    n = 10000
    for p, v in [(0.25, q.q1), (0.5, q.median), (0.75, q.q3)]:
        below = v
        assert below <= p * n + 0.01 * n and below + 1 >= p * n - 0.01 * n


def test_many_categories_can_be_indexed(spark):
    df = spark.range(120_000).select(F.col("id").cast("string").alias("p"))
    model, _, _ = encoding.fit_indexer(df, ["p"])
    assert encoding.index_categories(df, model).select("p_").distinct().count() == 120_000
