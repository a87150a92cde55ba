"""Document quality from supervised subword embeddings.

Every word and every character n-gram inside a word is hashed to a learned
vector; a document is the average of its vectors and a softmax layer gives the
probability that it is good text. Training is plain stochastic gradient descent
in numpy on a bounded sample of labelled rows. For scoring, the vectors are
projected on the output layer once, so a document costs one table look-up per
feature whatever the vectors' width.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kingside.llm.text import add_columns, labelled_texts, texts_of

#: Labelled rows that the vectors are trained on at most.
TRAINING_ROWS = 6000
BUCKET_BITS = 18
#: Character n-grams, counted in UTF-8 bytes; at most 4, as they are packed into 32 bits.
NGRAMS = (3, 4)
#: Bytes of text hashed at a time; the work takes about 40 times as much memory.
BLOCK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"[\x00-\x20]")
#: Weights of the places in a word, for its hash.
_PLACES = np.power(np.uint64(0x9E3779B97F4A7C15), np.arange(1, 65, dtype=np.uint64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """The top bits of a multiplied hash; 32-bit and 64-bit input both mix well there."""
    return ((hashes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def hashed_features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets and the document of each, one pair per kind (each n, then words); case is kept.

    All texts are hashed together with white space between them; n-grams never
    span white space, but may start or end with it, which marks a word's edge.
    """
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    document = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    space = joined <= 32
    joined = np.where(space, np.uint8(32), joined)
    kinds = []
    for n in NGRAMS:
        m = len(joined) - n + 1
        if m <= 0:
            continue
        packed = np.full(m, n, dtype=np.uint32)
        inside = np.ones(m, dtype=bool)
        for k in range(n):
            packed = (packed << np.uint32(8)) | joined[k : m + k]
            if 0 < k < n - 1:
                inside &= ~space[k : m + k]
        at = np.flatnonzero(inside)
        at = at[at < len(document)]
        kinds.append((_bucket(packed[at] + np.uint32(n)), document[at]))
    letters = np.flatnonzero(~space)
    if len(letters):
        first = np.flatnonzero(space[letters - 1])
        place = np.arange(len(letters)) - np.repeat(first, np.diff([*first, len(letters)]))
        words = np.add.reduceat(joined[letters] * _PLACES[place & 63], first)
        kinds.append((_bucket(words ^ (words >> np.uint64(29))), document[letters[first]]))
    return kinds


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text cut at white space, so that each piece is of about BLOCK_BYTES; a word longer than that is cut too."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        cut = _WHITE_SPACE.search(text, start + BLOCK_BYTES // 2, start + BLOCK_BYTES)
        end = cut.start() if cut else start + BLOCK_BYTES
        yield text[start:end]
        start = end + bool(cut)
    yield text[start:]


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What ``hashed_features`` gives for all texts, in parts that need little memory whatever the texts' length."""
    pieces, numbers, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            if pieces and size + len(piece) > BLOCK_BYTES:
                yield from _numbered(pieces, numbers)
                pieces, numbers, size = [], [], 0
            pieces.append(piece)
            numbers.append(i)
            size += len(piece) + 1
    if pieces:
        yield from _numbered(pieces, numbers)


def _numbered(pieces: list[bytes], numbers: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    own = np.array(numbers)
    return ((buckets, own[piece]) for buckets, piece in hashed_features(pieces))


@dataclass
class QualityModel:
    """Each feature's share in the log-odds of good text, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, document in features(texts):
            total += np.bincount(document, self.weights[buckets], len(texts))
            count += np.bincount(document, minlength=len(texts))
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(texts: list[bytes], labels: np.ndarray, width: int = 8, epochs: int = 3, rate: float = 100.0, seed: int = 7) -> QualityModel:
    """Fit vectors and the softmax layer, one document at a time in a seeded random order.

    The rate falls linearly to zero. Without rows, or with a single class, the
    score is the (smoothed) share of good rows.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), prior)
    bags = []
    for text in texts:
        buckets, counts = np.unique(np.concatenate([np.empty(0, np.int32), *(b for b, _ in features([text]))]), return_counts=True)
        bags.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    output = np.zeros((2, width), dtype=np.float32)
    output[1] = random.uniform(-1, 1, width)
    bias = np.array([0, prior], dtype=np.float32)
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            buckets, weight = bags[i]
            now = 1 - step / steps
            step += 1
            mean = weight @ vectors[buckets]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= 0.1 * now * np.outer(error, mean)
            bias -= 0.02 * now * error
            vectors[buckets] -= rate * now * weight[:, None] * back
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` of the labelled documents, whole texts each."""
    known = labelled_texts(docs, labels, label, rows)
    return train([t.encode() for t in known["text"]], known["label"].to_numpy(dtype=int))


def score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that each whole ``text`` is good.

    NULL and blank texts have no features and get the bias alone. Equal texts
    get equal scores. Other columns pass through; one called score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.Array], list]:
        return lambda texts: [shared.value.scores([t or b"" for t in texts_of(texts)])]

    return add_columns(docs, "text", "score double", start, keep)
