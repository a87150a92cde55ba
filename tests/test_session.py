"""Session helpers: the checked broadcast and lineage cutting."""

from __future__ import annotations

from pyspark.sql import functions as F

from kingside.session import broadcast_if_small, cut_lineage, new_output_dir, shared_dir


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big_side = spark.range(1000).withColumnRenamed("id", "k")
    joined = big_side.join(broadcast_if_small(small, max_rows=100), big_side.k == F.col("id"))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    kept = broadcast_if_small(small, max_rows=5)
    assert not kept.storageLevel.useMemory
    assert kept.count() == 10


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    cut = cut_lineage(df)
    assert cut.count() == 100 and cut.agg(F.sum("x")).first()[0] == 9900


def test_output_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = new_output_dir(spark, "r"), new_output_dir(spark, "r")
    assert a != b and a.startswith(shared_dir(spark).rstrip("/"))
