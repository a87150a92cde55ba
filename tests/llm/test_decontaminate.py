"""Benchmark matches against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from kingside.llm import decontaminate as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        n = min(window, len(item_words))
        for s in range(len(item_words) - n + 1 if n else 0):
            for i in range(len(doc) - n + 1):
                if doc[i : i + n] == item_words[s : s + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, text(rng.randrange(1, 12))) for i in range(12)] + [(90, ""), (91, None), (92, "B! a-b"), (3, "a b a a b b"), (3, "a b a a b b")]
    docs = [(i, text(rng.randrange(0, 60)) + rng.choice(["", " c ", " a-A."])) for i in range(60)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return docs, items, *frames


@pytest.mark.parametrize("window", [1, 4, 7])
@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_equals_plain_search(case, window, pass_bytes):
    docs, items, frame, item_frame = case
    found = d.find_matches(frame, item_frame, window, pass_bytes)
    got = {r.doc_id: (r.n_words, r.hit, r.item_ids) for r in found.withColumn("hit", d.words_in("spans")).collect()}
    assert got == {i: brute(t, items, window) for i, t in docs}


def test_cleaning(spark):
    passage = "the quick brown fox jumps over the lazy dog today"
    docs = [(1, f"Before it. {passage.title()}, after " + "more text " * 9, 5, 0), (2, passage, 5, 0), (3, "clean text", 7, 0), (4, None, None, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, spans int")
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    left = {r.doc_id: r for r in d.decontaminate(frame, items).collect()}
    assert set(left) == {1, 3, 4} and left[1].asDict().keys() == {"doc_id", "text", "n_chars", "spans"}
    assert left[1].text == "Before it. , after " + "more text " * 9 and left[1].n_chars == len(left[1].text)
    assert left[3].n_chars == 7 and left[4].text is None


def test_odd_texts_and_no_items(odd_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_matches(odd_docs, none).where("size(item_ids) > 0 or longest > 0").count() == 0
    assert d.find_matches(odd_docs.limit(0), none).count() == 0
    some = spark.createDataFrame([(1, "same words here"), (None, "no id")], "item_id long, text string")
    hits = d.find_matches(odd_docs, some).where("longest > 0").collect()
    assert sorted((r.doc_id or -1, r.item_ids) for r in hits) == [(-1, [""]), (4, ["1"]), (4, ["1"]), (5, ["1"])]
