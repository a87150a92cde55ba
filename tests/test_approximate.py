"""Approximate statistics checked against exact answers computed by brute force."""

from __future__ import annotations

import bisect
import datetime as dt

import duckdb

from kingside.plans import exploration
from kingside.operators.prepare import PREPARED_GAMES_SQL


def _prepared_sql(folder):
    return PREPARED_GAMES_SQL.replace("FROM games", f"FROM read_parquet('{folder}/games.parquet')")


def _groups(folder, group, measures):
    rows = duckdb.sql(f"WITH p AS ({_prepared_sql(folder)}) SELECT {group}, {', '.join(measures)} FROM p").fetchall()
    out = {}
    for r in rows:
        for i, m in enumerate(measures):
            out.setdefault((m, r[0]), [])
            if r[i + 1] is not None:
                out[(m, r[0])].append(r[i + 1])
    return out


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_most = bisect.bisect_right(values, v)
    return v in values and below <= p * n + 0.01 * n and at_most >= p * n - 0.01 * n


def test_approx_rating_quartiles_rank_error(spark, odd_dir):
    want = _groups(odd_dir, "opening_ply", ["white_rating", "black_rating"])
    got = exploration.approx_rating_quartiles(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        vals = want[(r.measure, r.opening_ply)]
        assert r.n == len(vals)
        if vals:
            for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
                assert _rank_ok(vals, v, p)


def test_approx_box_stats_exact_counts_and_means(spark, odd_dir):
    want = _groups(odd_dir, "Target", ["fix_time", "variable_time"])
    for r in exploration.approx_box_stats(spark, odd_dir).collect():
        vals = want[(r.measure, r.Target)]
        assert r.n == len(vals)
        if vals:
            assert abs(r.mean - sum(vals) / len(vals)) < 1e-9
            assert _rank_ok(vals, r.median, 0.5)
        else:
            assert r.mean is None and r.q1 is None


def test_heavy_hitter_bounds(spark, odd_dir):
    rows = duckdb.sql(
        f"WITH p AS ({_prepared_sql(odd_dir)}) "
        "SELECT opening_eco, count(*) FROM p WHERE opening_eco IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.opening_eco: r.n_estimate for r in exploration.approx_opening_frequency(spark, odd_dir).collect()}
    for code, n in exact.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total


def test_distinct_players_within_five_percent(spark, odd_dir):
    rows = duckdb.sql(f"SELECT created_at, white_id, black_id FROM read_parquet('{odd_dir}/games.parquet') WHERE created_at IS NOT NULL").fetchall()
    months = {}
    for t, w, b in rows:
        ms = t * 1000 if t < 1e11 else t
        month = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m")
        names = months.setdefault(month, set())
        names.update(x for x in (w, b) if x is not None)
    got = {r.month: r.players for r in exploration.monthly_players(spark, odd_dir).collect()}
    assert set(got) == set(months)
    for m, names in months.items():
        assert abs(got[m] - len(names)) <= 0.05 * len(names)
