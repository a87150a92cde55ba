"""The Merkle manifest against a tree built from plain lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kingside.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string, root int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree_with_siblings(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    level, owners, siblings = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        above, above_owners = [], []
        for i in range(0, len(level), 2):
            for own, other in ((i, i + 1), (i + 1, i)):
                if max(own, other) < len(level):
                    for leaf in owners[own]:
                        siblings[leaf].append(level[other])
            above.append(h(*level[i : i + 2]))
            above_owners.append(sum(owners[i : i + 2], []))
        level, owners = above, above_owners
    return level[0], siblings


def expected(rows):
    """{doc_id: (leaf, subroot, root, digest of the siblings)}"""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r[0], leaf_of(*r[:3])) for r in rows if r[1] == lang)
        trees[lang] = (own, *tree_with_siblings([x for _, x in own]))
    root, above = tree_with_siblings([trees[lang][1] for lang in langs])
    return {
        doc: (leaf, subroot, root, h(*siblings[i], *above[k]))
        for k, lang in enumerate(langs)
        for own, subroot, siblings in [trees[lang]]
        for i, (doc, leaf) in enumerate(own)
    }


@pytest.mark.parametrize("span_bits", [2, 12])
def test_equals_plain_trees(spark, monkeypatch, span_bits):
    monkeypatch.setattr(merkle, "SPAN_BITS", span_bits)
    langs = ["en"] * 77 + ["de"] * 16 + ["é"] * 17 + [None] * 5 + ["", "x"]
    rows = [(i * 7 % 1000, lang, [None, "", "Äpfel", "text " * i][i % 4], "clash", i) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    presented = [*values[:2], F.when(F.col("doc_id") % 3 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text"))]
    found = merkle.manifest(docs, F.col("lang"), F.col("doc_id"), values, presented).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all(r.verified == (r.id % 3 != 0) == (r.folded_root == r.root) for r in found)


def test_missing_nodes():
    assert merkle.missing_nodes({0, 1, 2, 3}, 4) == []
    assert merkle.missing_nodes({2, 3}, 5) == [(1, 0), (2, 1)]
    assert merkle.missing_nodes({4}, 5) == [(2, 0)]


def test_repeated_single_and_no_rows(spark):
    values = [F.col("doc_id"), F.col("text")]
    row = (None, "en", "same", None, None)
    found = merkle.manifest(spark.createDataFrame([row, row], SCHEMA), F.col("lang"), F.col("doc_id"), values).collect()
    assert len(found) == 2 and len(set(found)) == 1 and found[0].verified
    only = merkle.manifest(spark.createDataFrame([row], SCHEMA), F.col("lang"), F.col("doc_id"), values).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf_of(None, "same") and only.proof_sha256 == h()
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), F.col("lang"), F.col("doc_id"), values).count() == 0
