"""Near-duplicate vectors against all pairs, for one and for many shards."""

from __future__ import annotations

import numpy as np
import pytest

from kingside.llm.embeddings import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, kept string, key long"


def by_all_pairs(rows):
    """{vec_id: (n_links, component_id, kept)} from every pair's cosine."""
    usable = {}
    for vec_id, v, label, *_ in rows:
        if v and None not in v and np.isfinite(v).all() and np.any(v) and label is not None:
            usable[vec_id] = (label, np.float32(v).astype(float))
    links = {r[0]: set() for r in rows}
    for a, (la, x) in usable.items():
        for b, (lb, y) in usable.items():
            if a < b and la == lb and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[a].add(b)
                links[b].add(a)
    found = {}
    for a in sorted(links):
        todo, reached = [a], {a}
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        found[a] = (len(links[a]), min(reached), min(reached) == a)
    return found


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: groups of near copies of very different sizes, equal and scaled ones, borderline ones, and unusable ones."""
    random = np.random.default_rng(3)
    centers = random.standard_normal((40, 24))
    made = []
    for i in range(1100):
        c = 0 if i % 3 == 0 else int(random.integers(1, 40))
        made.append(centers[c] + random.standard_normal(24) * random.choice([0.05, 0.2, 0.3, 2]))
    made += [made[5]] * 150 + [made[7] * 4]
    listed = [(i, [float(x) for x in np.float32(v)], i % 2 if i < 600 else 0, "x", 1) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 1.0], [2.0, 2.0]]
    listed += [(5000 + i, v, 0, None, None) for i, v in enumerate(odd)] + [(6000, listed[5][1], None, None, None)]
    random.shuffle(listed)
    return listed


@pytest.mark.parametrize("shard_rows", [1 << 16, 200])
def test_equals_all_pairs(spark, rows, shard_rows):
    rows = [(int(r[0]), r[1], None if r[2] is None else int(r[2]), r[3], r[4]) for r in rows]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), shard_rows=shard_rows).collect()}
    expected = by_all_pairs(rows)
    assert found.keys() == expected.keys()
    links = sum(n for n, _, _ in expected.values())
    assert sum(min(found[i][0], n) for i, (n, _, _) in expected.items()) >= 0.99 * links
    assert all(found[i][0] <= n for i, (n, _, _) in expected.items())
    assert sum(found[i][1:] == e[1:] for i, e in expected.items()) >= 0.99 * len(expected)


def test_repeated_rows_and_no_rows(spark):
    row = (1, [1.0, 2.0], 0, None, None)
    found = near_duplicates(spark.createDataFrame([row, row, (None, [1.0, 2.0], 0, None, None)], SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
