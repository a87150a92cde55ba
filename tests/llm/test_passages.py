"""Repeated passages: compact windows by definition, and planted passages found where they stand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kingside.llm import passages


@pytest.mark.parametrize("least", [1, 3, 8])
def test_compact_windows_by_definition(least):
    values = np.random.default_rng(least).integers(0, 1 << 63, 60, dtype=np.uint64)
    got = set(zip(*(x.tolist() for x in passages.compact_windows(values, least))))
    expected = set()
    for c in range(60):
        left = max([i + 1 for i in range(c) if values[i] < values[c]], default=0)
        right = min([i - 1 for i in range(c + 1, 60) if values[i] < values[c]], default=59)
        if right - left + 1 >= least:
            expected.add((c, left, right))
    assert got == expected


def test_planted_passages(spark, odd_docs):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage = words(70)
    near = list(passage)
    near[30] = "other"
    docs = {i: words(150) for i in range(40)}
    for i, p in ((3, passage), (9, passage), (20, near), (31, passage)):
        docs[i][i : i + len(p)] = p
    docs[35][5:45] = passage[:40]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string").repartition(4)
    got = {(r.doc_id, r.first_word, r.end_word, r.source_doc_id, r.source_first_word) for r in passages.repeated_passages(frame).collect()}
    assert got == {(i, i, i + 70, 3, 3) for i in (9, 20, 31)}
    found = passages.repeated_passages(odd_docs).collect()
    assert all(r.doc_id is not None for r in found)
    assert passages.repeated_passages(odd_docs.limit(0)).count() == 0


def test_copies_of_short_texts(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50 + i % 11)) for i in range(44)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id long, text string")
    got = {tuple(r) for r in passages.repeated_passages(frame).collect()}
    assert got == {(44 + i, 0, 50 + i % 11, i, 0) for i in range(44)}


def test_passages_that_an_earlier_text_quotes_in_part(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    docs = {}
    for i in range(40):
        passage = words(60)
        docs[i] = words(50) + passage[10:50] + words(50)
        docs[100 + i], docs[200 + i] = words(50) + passage + words(50), words(40) + passage + words(60)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    assert {(r.doc_id, r.source_doc_id) for r in passages.repeated_passages(frame).collect()} == {(200 + i, 100 + i) for i in range(40)}


def test_passages_with_a_word_more_or_less(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    docs, expected = {}, set()
    for i in range(40):
        passage = words(80)
        changed = [*passage[:40], "new", *passage[40:]] if i % 2 else passage[:40] + passage[41:]
        docs[i], docs[100 + i] = ["a", *passage, "b"], ["c", "d", *changed, "e"]
        expected.add((100 + i, 2, 2 + len(changed), i, 1))
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    assert {tuple(r) for r in passages.repeated_passages(frame).collect()} == expected


def test_words_that_repeat_over_and_over(spark):
    rng = random.Random(10)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    docs = {}
    for i in range(20):
        before, after, repeated = words(30), words(30), (["so"] * 300 if i % 2 else ["so", "on"] * 150)
        docs[i], docs[100 + i] = words(40) + before + repeated + words(40), words(60) + before + repeated[:200] + after
        docs[200 + i] = words(50) + repeated[:100] + after + words(50)
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    # A text of 400 words has about 10 places a hash function, however often its words repeat.
    assert max(len(r.windows) for r in passages._windows(frame).collect()) <= passages.HASHES * 30
    covered = {}
    for r in passages.repeated_passages(frame).collect():
        assert r.source_doc_id < r.doc_id
        covered.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    for i in range(20):
        assert covered[100 + i] >= set(range(60, 60 + 30 + 200))
        assert covered[200 + i] >= set(range(50, 50 + 100 + 30))


def test_shuffles_are_released_between_steps(spark, monkeypatch):
    steps, store, release = [], passages.stored, passages.release_shuffles
    monkeypatch.setattr(passages, "stored", lambda df, name: steps.append(name) or store(df, name))
    monkeypatch.setattr(passages, "release_shuffles", lambda session: steps.append("release") or release(session))
    rng = random.Random(12)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    frame = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id long, text string")
    assert [tuple(r) for r in passages.repeated_passages(frame).collect()] == [(2, 0, 60, 1, 0)]
    assert steps == ["compact-windows", "shared-places", "release", "passage-pairs", "release"]


def test_no_likely_pair_is_left_out():
    rng = np.random.default_rng(11)
    for words in (2, 3, 8, 3000):
        base = rng.integers(1, words + 1, (300, 130)).astype(np.uint16)
        x, y = base[:, 10:115].copy(), base[:, 10:115].copy()
        for row in range(300):
            shift, at, changed = rng.integers(-4, 5), rng.integers(0, 105), rng.integers(0, 105, rng.integers(0, 25))
            y[row, at:] = base[row, 10 + at + shift : 115 + shift]
            y[row, changed] = rng.integers(1, 3000, len(changed))
        expected = passages._reaches_far(x == y) | passages._reaches_far(passages._equal_words(x, y))
        assert (passages.passage_around(x, y) == expected).all() and expected.any()
