"""Byte-level BPE against the library's own encoding, and exact round trips."""

from __future__ import annotations

import pytest

from kingside.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.default_rank_file()


@pytest.fixture(scope="module")
def encodings(ranks):
    with open(ranks, "rb") as f:
        return bpe.encodings(f.read())


def test_round_trip_of_odd_texts(odd_docs, ranks, encodings):
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert bytes(r.decoded).decode() == (r.text or "")
        assert r.token_ids == encodings[0].encode_ordinary(r.text or "")


@pytest.mark.parametrize(
    "text",
    [
        "It's 3rd-party code, isn't it?  \n\n" * 6000,
        "a1b2 c3!! d's " * 9000,
        "word" + " " * 40_000 + "next" + "\n" * 40_000,
        " " * 60_000,
        "東京。大阪、" * 12_000,
    ],
)
def test_pieces_equal_one_call(encodings, text):
    assert bpe.encode_text(text, *encodings) == encodings[0].encode_ordinary(text)


def test_white_space_too_long_for_the_library(encodings):
    text = "a" + " " * 2_000_000 + "b"
    assert encodings[0].decode(bpe.encode_text(text, *encodings)) == text


def test_no_rows(odd_docs, ranks):
    empty = bpe.decode(bpe.encode(odd_docs.limit(0), ranks), ranks)
    assert empty.count() == 0 and {"token_ids", "decoded"} <= set(empty.columns)
