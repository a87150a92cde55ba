"""Fingerprints: the edited text against plain slicing, and what copies and strangers share."""

from __future__ import annotations

import hashlib
import random

import pytest

from kingside.llm import fingerprints
from tests.compare import rows_made


def edited(texts):
    """Each text with its last quarter replaced by the start of the next one."""
    return [t[: len(t) - len(t) // 4] + texts[(k + 1) % len(texts)][: len(t) // 4] for k, t in enumerate(texts)]


@pytest.mark.parametrize("ids", [range(400), [i**3 for i in range(400)], [5]])
def test_edited_text_and_likeness(spark, ids, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 37)
    rng = random.Random(4)
    texts = [" ".join(f"é{int(rng.paretovariate(0.4)) % 5000}" for _ in range(rng.randrange(0, 150))) for _ in ids]
    texts[len(texts) // 2] = texts[0]
    rows = list(zip(ids, texts))
    rng.shuffle(rows)
    got = sorted(fingerprints.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect())
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in got] == [(i, len(t), hashlib.sha256(e.encode()).hexdigest()) for i, t, e in zip(sorted(ids), texts, edited(texts))]
    assert got[0].fingerprint == got[len(got) // 2].fingerprint
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    if len(got) > 1:
        assert sum(r.near_edited for r in got) > 5 * sum(r.near_next for r in got)


def test_odd_texts(odd_docs):
    got = fingerprints.edited_fingerprints(odd_docs).collect()
    assert len(got) == odd_docs.where("doc_id is not null").count()
    assert len({r.fingerprint for r in got if r.doc_id in (4, 5)}) == 1
    assert fingerprints.edited_fingerprints(odd_docs.limit(0)).count() == 0


def test_terms_of_both_texts_are_held_once(spark):
    rng = random.Random(7)
    texts = [" ".join(f"word{rng.randrange(400)}" for _ in range(100)) for _ in range(50)]
    found = fingerprints.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found.collect()
    in_either = sum(len({*t.split(), *e.split()}) for t, e in zip(texts, edited(texts)))
    again = len({*texts[0].split()}) + 1  # the first text also stands after the last, where it is cut short
    assert max(rows_made(found, "Generate")) <= in_either + again + len(texts) + 1
