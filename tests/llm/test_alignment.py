"""Token alignment against a plain walk over both libraries' tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from kingside.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_statistics(texts, paths):
    """The figures of each text from the tokenizers' own output, one token at a time."""
    a_model = tokenizers.Tokenizer.from_file(paths[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    alphabet, b_bytes = alignment._byte_alphabet(), alignment.piece_bytes(b_model)
    groups = []
    for text in texts:
        own = []
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if text and b"".join(b_bytes[i] for i in b) == (" " + text).encode():
            x, y, a_end, b_end, a, b = [], [], 0, 0, a[::-1], b[::-1]
            while a or b:
                if a_end <= b_end:
                    x.append(a.pop())
                    a_end += len(bytes(alphabet[c] for c in a_model.id_to_token(x[-1])))
                else:
                    y.append(b.pop())
                    b_end += len(b_bytes[y[-1]])
                if a_end == b_end:
                    own.append((x, y))
                    x, y = [], []
        groups.append(own)
    links = [[(i, j) for x, y in own for i in x for j in y] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (
            sum(len(x) for x, _ in own),
            sum(len(y) for _, y in own),
            len(own),
            len(made),
            sum(counts[pair] == most[pair[0]] for pair in made),
            sum(counts[pair] for pair in made),
            sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own).encode()).hexdigest() if own else "",
        )
        for own, made in zip(groups, links)
    ]


def statistics(docs, paths):
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in alignment.link_statistics(docs, *paths).collect()}


def test_equals_plain_walk(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1 << 16)
    # Invented texts; the special tokens' strings are ordinary text here.
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> <s> </s> <0x41>", "a▁b", "café é ﬁ", "x" * 9000, "東京と\U0001f600\U0001f600", "don't stop\r\n\tnow\x00!"]
    texts += ["Tokenizers disagree about uncommon words, unbelievably so " * n for n in (1, 1, 3, 400)] + [f"word{i} " * (i % 9) + "ending" for i in range(300)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block int").repartition(3)
    found = statistics(docs, paths)
    assert len(found) == len(texts)
    for i, row in enumerate(plain_statistics(texts, paths)):
        assert found[i] == row, texts[i][:50] if texts[i] else texts[i]


def test_odd_rows_and_no_rows(odd_docs, paths):
    assert alignment.link_statistics(odd_docs, *paths).count() == odd_docs.count()
    assert alignment.link_statistics(odd_docs.limit(0), *paths).count() == 0


def test_large_groups_are_summed_up(monkeypatch):
    import numpy as np

    groups, a, b = np.array([[0, 3, 0, 2]]), np.array([5, 5, 6]), np.array([7, 8])
    written = alignment.links_of(groups, a, b)
    monkeypatch.setattr(alignment, "_WRITTEN_OUT", 1)
    _, x, y, times = alignment.links_of(groups, a, b)
    assert Counter(zip(written[1].tolist(), written[2].tolist())) == {(i, j): n for i, j, n in zip(x.tolist(), y.tolist(), times.tolist())}
