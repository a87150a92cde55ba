"""Toxicity scores: boosted trees over a few dense features, calibrated with isotonic regression.

The features are densities and rates, most of them built on a lexicon of words
and word beginnings learned from labelled rows. Spark ML fits the trees and the
calibration, each on rows that the step before has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kingside.llm.text import add_columns, alphanumeric_words, labelled_texts, texts_of

#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = frozenset(w.encode() for w in "you your yours yourself du dich dir dein ihr euch tu te toi ton vous votre tú ti usted vosotros".split())
#: How many words around a lexicon word count as near.
NEAR = 4
#: Bytes at a word's start that the lexicon also learns, for compounds and inflected forms.
BEGINNING = 6

#: Labelled rows that the lexicon, trees and calibration are fitted on at most.
TRAINING_ROWS = 12_000

FEATURES = ("word_density", "beginning_density", "lexicon_words", "distinct_words", "near_reader", "capitals", "punctuation", "obfuscation", "log_words")

_CAPITALS = bytes(c for c in range(256) if not 0x41 <= c <= 0x5A)
_MARKS = bytes(c for c in range(256) if c not in b"!?*#$%&@")
#: A word with digits or symbols among its letters, or a letter four times in a row.
_OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]|([A-Za-z])\1{3}")


def _terms(words: list[bytes]) -> set[bytes]:
    """Distinct words, and beginnings of longer words marked with a trailing hyphen."""
    distinct = set(words)
    return distinct | {w[:BEGINNING] + b"-" for w in distinct if len(w) >= BEGINNING}


def learn_lexicon(texts: list[bytes], labels: np.ndarray, least: int = 5, odds: float = 2.5) -> dict[bytes, float]:
    """Terms at least e**odds times likelier in toxic texts, with their log-odds.

    A term must occur in ``least`` toxic texts. Repeated texts count once, so
    that a much-copied text doesn't lend its words weight. No terms without both classes.
    """
    seen: dict[bytes, int] = {}
    for text, label in zip(texts, labels):
        seen[text] = max(seen.get(text, 0), int(label))
    counts = (Counter(), Counter())
    for text, label in seen.items():
        counts[label].update(_terms(alphanumeric_words(text)))
    toxic = sum(seen.values())
    clean = len(seen) - toxic
    if not toxic or not clean:
        return {}
    ratio = np.log((clean + 1) / (toxic + 1))
    scored = {t: float(np.log((n + 0.5) / (counts[0][t] + 0.5)) + ratio) for t, n in counts[1].items() if n >= least}
    return {t: s for t, s in scored.items() if s >= odds}


def text_features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """The FEATURES of one text; all zero for a text without words."""
    words = alphanumeric_words(text)
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    hits = [i for i, w in enumerate(words) if w in lexicon]
    beginnings = sum(lexicon.get(w[:BEGINNING] + b"-", 0.0) for w in words if len(w) >= BEGINNING)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    return [
        sum(lexicon[words[i]] for i in hits) / n,
        beginnings / n,
        float(len(hits)),
        float(len({words[i] for i in hits})),
        near / n,
        len(text.translate(None, _CAPITALS)) / size,
        len(text.translate(None, _MARKS)) / size,
        sum(1 for _ in _OBFUSCATED.finditer(text)) / n,
        float(np.log(n)),
    ]


@dataclass
class ToxicityModel:
    """The lexicon, and the trees with their calibration (None where the labels hold a single class)."""

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _cross_features(texts: list[bytes], labels: np.ndarray) -> list[list[float]]:
    """Each text's features by a lexicon learned from the other half, as new texts will have them."""
    half = np.array([text_half(t) for t in texts])
    rows: list[list[float]] = [[]] * len(texts)
    for side in (0, 1):
        lexicon = learn_lexicon([t for t, h in zip(texts, half) if h != side], labels[half != side])
        for i in np.flatnonzero(half == side):
            rows[i] = text_features(texts[i], lexicon)
    return rows


def text_half(text: bytes) -> int:
    """0 or 1, the same for equal texts, so that copies never stand in both halves."""
    return zlib.crc32(text) & 1


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents: four fifths for the trees, the rest to calibrate them.

    With one class only (or no rows) the model gives every text the smoothed share of toxic rows.
    """
    known = labelled_texts(docs, labels, label, rows)
    texts, target = [t.encode() for t in known["text"]], known["label"].to_numpy(dtype=int)
    share = float((target.sum() + 1) / (len(target) + 2))
    held = np.arange(len(texts)) % 5 == 0
    if min(len(set(target[~held].tolist())), len(set(target[held].tolist()))) < 2:
        return ToxicityModel({}, None, None, share)
    features = [(x, float(y), bool(h)) for x, y, h in zip(_cross_features(texts, target), target, held)]
    frame = docs.sparkSession.createDataFrame(features, "features array<double>, label double, held boolean").coalesce(1)
    frame = frame.withColumn("features", array_to_vector("features")).cache()
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(frame.where("not held"))
    raw = trees.transform(frame.where("held")).select(vector_to_array("probability")[1].alias("raw"), "label")
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(raw)
    frame.unpersist()
    return ToxicityModel(learn_lexicon(texts, target), trees, calibration, share)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the calibrated probability (0 to 1) that each whole ``text`` is toxic.

    NULL and blank texts have zero features and get the score of such. Equal
    texts get equal scores. Other columns pass through; one called score is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "score"]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.share).alias("score"))
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)

    def start() -> Callable[[pa.Array], list]:
        return lambda texts: [[text_features(t or b"", lexicon.value) for t in texts_of(texts)]]

    # The columns kept stand in a struct, so none of them clashes with what the models add.
    held = docs.select(F.struct(*kept).alias("kept"), "text")
    features = add_columns(held, "text", "features array<double>", start, ["kept"]).withColumn("features", array_to_vector("features"))
    raw = model.trees.transform(features).select("kept", vector_to_array("probability")[1].alias("raw"))
    # The calibration is a step function; a hundredth of the raw score keeps the order within a step.
    return model.calibration.transform(raw).select("kept.*", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))
