"""Archives: exact round trips, and repeats against a plain grouping."""

from __future__ import annotations

import base64
import hashlib

import pytest

from kingside.llm import warc

PAYLOADS = ["<a>one</a>", "<a>one</a>", None, "", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "été \n", "<a>one</a>", "y" * 300_000, "été \n"]


@pytest.fixture
def pages(spark):
    rows = [(i * 3, None if i == 2 else f"http://example.org/{i}\r\nWARC-Type: forged", p) for i, p in enumerate(PAYLOADS)]
    return rows, spark.createDataFrame(rows, "record_id long, uri string, payload string").repartition(3)


@pytest.mark.parametrize("least", [0, 5, 10**6])
def test_archive_and_revisits(spark, pages, tmp_path, least):
    rows, frame = pages
    full, lean = f"{tmp_path}/full", f"{tmp_path}/lean"
    warc.archive(frame, full)
    back = {r.record_id: r for r in warc.read_archive(spark, full, payloads=True).collect()}
    assert {i: back[i].payload for i, _, _ in rows} == {i: p or "" for i, _, p in rows}
    warc.deduplicate(spark, full, lean, least)
    kept = {r.record_id: r.payload for r in warc.read_archive(spark, lean, payloads=True).collect()}
    got = {r.record_id: r for r in warc.resolve(warc.read_archive(spark, lean)).collect()}
    assert len(got) == len(rows)
    for i, _, p in rows:
        payload = (p or "").encode()
        original = max(j for j, _, q in rows if (q or "") == (p or ""))
        revisit = original != i and len(payload) >= least
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("revisit", original) if revisit else ("response", None))
        assert got[i].payload_bytes == len(payload) and kept[i] == ("" if revisit else payload.decode())


def test_no_pages(spark, pages, tmp_path):
    warc.archive(pages[1].limit(0), f"{tmp_path}/none")
    warc.deduplicate(spark, f"{tmp_path}/none", f"{tmp_path}/lean")
    assert warc.read_archive(spark, f"{tmp_path}/lean").count() == 0
