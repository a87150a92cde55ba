"""Quality and toxicity models: accuracy on rows held out from training, and odd input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kingside.llm import quality, toxicity

#: Made up for the test: word lists that texts are drawn from.
COMMON = "the of and river stone walks under bright morning while people read quietly near old trees".split()
JUNK = ["###", "$$$", "BUY!!", "click>>", "|", "%%%"]
INSULTS = ["idiot", "moron", "trash"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = []
    for i in range(700):
        junk, rude = rng.random() < 0.4, rng.random() < 0.4
        words = [rng.choice(JUNK if junk and rng.random() < 0.3 else COMMON) for _ in range(rng.randrange(20, 80))]
        if rude:
            words[5] = words[11] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(not junk), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4).cache()


@pytest.mark.parametrize(("operator", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy(corpus, operator, label):
    held_out = F.col("doc_id") % 4 == 0
    model = operator.fit(corpus, corpus.select("doc_id", label).where(~held_out), label)
    scored = operator.score(corpus.where(held_out), model)
    right = scored.where((F.col("score") >= 0.5).cast("int") == F.col(label)).count()
    assert right >= 0.95 * scored.count()


@pytest.mark.parametrize(("operator", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_odd_texts_and_missing_labels(corpus, odd_docs, operator, label):
    known = corpus.select("doc_id", label)
    for labels in (known, known.where(f"{label} = 1"), known.limit(0), known.withColumn(label, F.lit(None).cast("int"))):
        model = operator.fit(corpus, labels, label, rows=300)
        rows = operator.score(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id in (4, 5)}) == 1
    assert operator.score(odd_docs.limit(0), model).count() == 0


def test_long_texts_score_in_parts():
    """A text of 20 MB gets the score that it gets when hashed at once, in little memory."""
    import tracemalloc

    import numpy as np

    model = quality.QualityModel(np.random.default_rng(1).standard_normal(1 << quality.BUCKET_BITS).astype(np.float32), 0.1)
    short = [b"", b" \n ", "some  wörds\there and there ".encode() * 1000, b"x"]
    total, count = np.zeros(len(short)), np.zeros(len(short))
    for buckets, document in quality.hashed_features(short):
        total += np.bincount(document, model.weights[buckets], len(short))
        count += np.bincount(document, minlength=len(short))
    whole = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))
    for size in (1 << 19, 1000):
        quality.BLOCK_BYTES, before = size, quality.BLOCK_BYTES
        assert np.allclose(model.scores(short), whole)
        quality.BLOCK_BYTES = before
    text = b"twenty megabytes of words " * 800_000
    tracemalloc.start()
    assert 0 < model.scores([text])[0] < 1
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
