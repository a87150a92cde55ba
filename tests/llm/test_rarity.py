"""The elements that similar sets are bound to share, against their definition."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from kingside.llm import links, rarity


@pytest.mark.parametrize("least_frequent, bucket", [(1 << 30, 1 << 21), (6, 1 << 21), (1, 50), (1 << 30, 50)])
def test_similar_sets_share_a_posting(spark, monkeypatch, least_frequent, bucket):
    monkeypatch.setattr(rarity, "LEAST_FREQUENT", least_frequent)
    monkeypatch.setattr(rarity, "BUCKET_ELEMENTS", bucket)
    rng = np.random.default_rng(5)
    hashes = rng.integers(-(1 << 63), 1 << 63, 400)
    sets = {}
    for i in range(60):
        base = set(rng.choice(hashes[: 40 if i % 3 else 400], rng.integers(1, 25), replace=False).tolist())
        edited = set(base)
        if len(base) > 8:
            edited = edited - {min(edited)} | {int(hashes[i])}
        sets[i], sets[100 + i] = base, edited
    rows = [(k, list(v)) for k, v in sets.items()]
    # One set comes twice.
    frame = spark.createDataFrame(rows + rows[:1], "node long, values array<long>").repartition(3)
    got = rarity.rarest_first(frame, 80).collect()
    groups = {k: {r.group: r.place for r in got if r.node == k} for k in sets}
    for k, places in groups.items():
        assert set(places) <= sets[k] and len(set(places.values())) == len(places)
        assert all(0 <= p <= len(sets[k]) - -(-len(sets[k]) * 80 // 100) for p in places.values())
    similar = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(similar) >= 30
    assert all(groups[a].keys() & groups[b].keys() for a, b in similar)
    if least_frequent > 1000:
        counts = {h: sum(h in s for s in sets.values()) for h in hashes.tolist()}
        for k, places in groups.items():
            ordered = sorted(sets[k], key=lambda h: (counts[h], h))
            assert all(ordered[p] == h for h, p in places.items())


def test_pairs_left_apart_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    hashes = rng.integers(-(1 << 63), 1 << 63, 60).tolist()
    sets = {k: set(rng.choice(hashes, n, replace=False).tolist()) for k, n in enumerate(rng.integers(4, 30, 40))}
    for k in range(40):
        # As many elements less as are allowed.
        sets[100 + k] = set(sorted(sets[k])[len(sets[k]) // 5 :])
    frame = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "node long, values array<long>")
    got = {tuple(sorted((r.a, r.b))) for r in links._pairs_by_rarity(frame.selectExpr("node", "node as to"), frame, 80).collect()}
    assert {(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} <= got


def test_tasks_work_on_few_elements_at_a_time(spark, monkeypatch):
    first = rarity._first

    def watched(n, percent):
        # Half a million elements take up some 80 MB of a worker.
        if len(n) > 700_000:
            raise MemoryError(f"{len(n)} elements at a time")
        return first(n, percent)

    monkeypatch.setattr(rarity, "_first", watched)
    # Each set comes under two nodes, so all elements stand in several sets.
    sets = spark.range(0, 120_000, 1, 8).selectExpr("id as node", "transform(sequence(0, 11), k -> xxhash64(k, id div 2)) as values")
    assert rarity.rarest_first(sets, 80).count() == 120_000 * 3


def test_no_sets(spark):
    assert rarity.rarest_first(spark.createDataFrame([], "node long, values array<long>"), 80).count() == 0
