"""Stored intermediate results leave no shuffle files behind."""

from __future__ import annotations

import time
from pathlib import Path

from kingside.llm.tables import release_shuffles, stored


def test_shuffles_of_the_last_job_are_released(spark):
    folders = [Path(d.getPath()) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shuffled = lambda: {f for d in folders for f in d.rglob("shuffle_*.data")}
    before = shuffled()
    counts = stored(spark.range(100_000).repartition(4, "id").groupBy("id").count(), "counts")
    made = shuffled() - before
    assert made
    release_shuffles(spark)
    ends = time.time() + 5
    while made & shuffled() and time.time() < ends:
        time.sleep(0.1)
    assert not made & shuffled()
    assert counts.count() == 100_000
