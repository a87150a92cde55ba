"""Near-duplicate documents and lines against plain comparisons of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kingside.llm import lines, minhash
from kingside.llm.graph import components


class Classes:
    """Union of linked items, each class named after its least member."""

    def __init__(self, items):
        self.least = {i: i for i in items}

    def __getitem__(self, i):
        while self.least[i] != i:
            i = self.least[i]
        return i

    def link(self, a, b):
        a, b = sorted((self[a], self[b]))
        self.least[b] = a


def similar(a, b, percent=80):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def classes(sets):
    found, names = Classes(sets), sorted(sets)
    for k, a in enumerate(names):
        for b in names[:k]:
            if similar(sets[a], sets[b]):
                found.link(a, b)
    return {i: found[i] for i in sets}


def runs(words, width):
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.fixture(scope="module")
def variants():
    """Chains of ever more edited copies, many copies of one text, and unrelated texts."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 30)):
                words[rng.randrange(len(words))] = word()
    return texts + [texts[0]] * 40 + [" ".join(word() for _ in range(30)) for _ in range(60)]


@pytest.mark.parametrize("width", [2, 5])
def test_documents_equal_all_pairs(spark, variants, width):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(variants)]
    sets = {i: runs(t.split(), width) for i, t in rows}
    expected = classes(sets)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_odd_documents(odd_docs):
    got = minhash.near_duplicates(odd_docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None) == [
        (0, 0, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (4, 4, True), (5, 4, False), (6, 6, True), (7, 7, True), (8, 8, True)
    ]
    assert len(got) == odd_docs.count() and minhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_lines_equal_all_pairs(spark, variants):
    rng = random.Random(2)
    pool = list(variants) + ["too short", ""]
    rng.shuffle(pool)
    docs = [(i, "\n".join(pool[i * 5 : i * 5 + 5])) for i in range(len(pool) // 5 + 1)]
    sets = {(i, k): runs(line.split(), 5) for i, t in docs for k, line in enumerate(t.split("\n")) if len("".join(line.split())) >= lines.LEAST_LETTERS}
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    got = {(r.doc_id, r.line): ((r.class_doc_id, r.class_line), r.repeats) for r in lines.repeated_lines(frame).collect()}
    assert got == {at: (first, first != at) for at, first in classes(sets).items()}


def test_different_lines_are_told_apart():
    """A million different lines of five equally rare words, invented for the test: no two look alike."""
    import numpy as np

    seen = []
    for first in range(0, 1_000_000, 20_000):
        text = "\n".join(f"word{i % 97} line{i} number{i % 89} of{i % 83} many" for i in range(first, first + 20_000))
        for _, _, node, n, _, _ in lines._token_sets([text.encode()], np.ones(1 << lines.COUNT_BITS, dtype=np.float32)):
            assert (n == 1).all()
            seen.append(node)
    assert len(np.unique(np.concatenate(seen))) == 1_000_000


def test_lines_of_few_words_and_of_texts_without_spaces(spark):
    docs = [(1, "Acknowledgements\nhi\n今日はとても良い天気です"), (2, "acknowledgements!\nhi\n今日はとても良い天気です\n今日は"), (3, "\n" * 5 + "Acknowledgements")]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("repeats").collect()
    assert sorted((r.doc_id, r.line, r.class_doc_id, r.class_line) for r in found) == [(2, 0, 1, 0), (2, 2, 1, 2), (3, 5, 1, 0)]


def test_blocks_of_lines(monkeypatch):
    texts = [b"one\ntwo\n\nthree", None, b"", b"four", b"five\n"]
    for size in (1, 4, 1000):
        monkeypatch.setattr(lines, "BLOCK_BYTES", size)
        found = [(int(d), int(k), line) for doc, number, text in lines._blocks(texts) for d, k, line in zip(doc, number, text.tobytes().split(b"\n"), strict=True)]
        assert found == [(i, k, line) for i, t in enumerate(texts) for k, line in enumerate((t or b"").split(b"\n"))]


def test_lines_around_a_common_passage(spark):
    """Lines that hold one passage, edited here and there, are linked only where they are similar as a whole."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    docs = []
    for i in range(150):
        words = list(passage)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = word()
        docs.append((i, " ".join([word() for _ in range(rng.choice((0, 2, 5, 9, 30)))] + words)))
    expected = classes({i: runs(t.split(), 5) for i, t in docs})
    got = {r.doc_id: r.class_doc_id for r in lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == expected and len(set(expected.values())) > 10


def test_cleaned_lines(spark, odd_docs):
    docs = [(2, "One line that returns, often.\nfirst text here\n\nend", 9, "a"), (5, "own words stand here\none line THAT returns often", 9, "b"), (7, "one line that returns often", 9, "c"), (None, "one line that returns often", 9, "d")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long, line string")
    left = {r.line: (r.text, r.n_chars) for r in lines.deduplicate_lines(frame).collect()}
    assert left == {"a": (docs[0][1], 9), "b": ("own words stand here", 20), "d": (docs[3][1], 9)}
    assert sorted(r.doc_id for r in lines.deduplicate_lines(odd_docs).where("doc_id is not null").collect()) == [0, 1, 2, 3, 4, 4, 6, 7, 8]
    assert lines.deduplicate_lines(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.md5(F.col("id").cast("string")).alias("a"), F.md5((F.col("id") + 1).cast("string")).alias("b"))
    found = components(edges)
    assert found.count() == 301 and found.select("component").distinct().count() == 1
