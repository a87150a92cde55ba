"""The stages one after the other, on a small corpus with a case for each."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: good texts of random words, junk, copies, and a benchmark passage."""
    rng = random.Random(8)
    words = lambda n: " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.randrange(90)}" for _ in range(n))
    good = [f"{words(30)}\n{words(30)}" for _ in range(150)]
    junk = [" ".join(rng.choice(["$$$", "###", "BUY!!"]) for _ in range(60)) for _ in range(50)]
    passage = words(25)
    changed = good[3].split(" ")
    changed[-1] = "other"
    special = [" ".join(changed), good[4].split("\n")[0] + "\n" + words(40), f"{words(60)} {passage}", passage, good[5].replace("\n", " ")]
    docs = [(i, t, "en", "made", len(t)) for i, t in enumerate(good + junk + special)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(200) if i % 3], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, good, passage


def test_every_stage_takes_effect(spark, folder):
    path, good, passage = folder
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert [left[i].text for i in range(150)] == good
    assert not any(150 <= i < 200 for i in left)
    assert left.keys().isdisjoint({200, 203, 204})
    assert "\n" not in left[201].text and left[201].n_chars == len(left[201].text)
    assert passage not in left[202].text and len(left[202].text.split()) == 60
    assert all(r.round_trip and r.token_ids for r in left.values())


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns
        assert stage(spark, docs.limit(0), folder[0]).count() == 0
