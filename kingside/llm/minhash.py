"""Near-duplicate documents: b-bit MinHash candidates, links confirmed on full shingle sets.

1. Every text becomes a set of hashed word shingles. Documents with equal sets
   are one node, so exact copies cost nothing later, however many there are.
2. Nodes that agree on a band of minima are candidates. Each is first paired
   with one leading node of its band only, which is linear in the group's size.
3. What those links leave apart is compared across components, by the bits that
   two packed signatures share, and the likely pairs are confirmed too.

At similarity 0.8 a pair escapes all bands with a probability of 3 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kingside.llm.links import linked_components, with_leads
from kingside.llm.tables import stored
from kingside.llm.text import add_columns, spaced_words, texts_of

BANDS, ROWS = 32, 5
#: Bits of each minimum that a packed signature keeps.
KEPT_BITS = 4
#: Shingles hashed at a time, so that a very long text needs no more memory than others.
_BLOCK = 2048

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = made = xxhash.xxh3_64_intdigest(word)
        return made

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of all words when there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = (runs ^ words[k : len(words) - width + 1 + k]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def minima(values: np.ndarray) -> np.ndarray:
    """The least value under each of the BANDS * ROWS hash functions."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(short), _BLOCK):
        hashed = short[first : first + _BLOCK] * _FACTORS
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band; keys of different bands never meet, as each starts from its number."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for column in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low KEPT_BITS bits of every minimum, packed into 64-bit numbers."""
    low = (least & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint64).reshape(-1, 64 // KEPT_BITS)
    return (low << (np.arange(64 // KEPT_BITS, dtype=np.uint64) * np.uint64(KEPT_BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for bits that agree by chance."""

    def differing(x: Column, y: Column) -> Column:
        folded = x.bitwiseXOR(y)
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 1))
        folded = folded.bitwiseOR(F.shiftrightunsigned(folded, 2))
        return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    differ = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-KEPT_BITS
    return (1 - differ / F.lit(float(BANDS * ROWS)) - chance) / (1 - chance)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, node, bits, bands) per row; node identifies the shingle set, NULL when empty."""

    def start() -> Callable[[pa.Array], list]:
        hashes = WordHashes()

        def apply(texts: pa.Array) -> list:
            rows = []
            for text in texts_of(texts):
                values = shingles(hashes.of(spaced_words(text or b"")), width)
                if len(values):
                    least = minima(values)
                    rows.append((len(values), hashlib.blake2b(values.tobytes(), digest_size=16).digest(), packed_bits(least), band_keys(least)))
                else:
                    rows.append((0, None, None, None))
            return [list(c) for c in zip(*rows)] if rows else [[]] * 4

        return apply

    return add_columns(docs, "text", "n_shingles long, node binary, bits array<long>, bands array<long>", start, ["doc_id"])


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, values) with the whole shingle set of each (doc_id, node) in ``wanted``."""

    def start() -> Callable[[pa.Array], list]:
        hashes = WordHashes()

        def apply(texts: pa.Array) -> list:
            sets = [shingles(hashes.of(spaced_words(t or b"")), width) for t in texts_of(texts)]
            return [[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], [s.view(np.int64) for s in sets]]

        return apply

    found = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id")
    # Where an id stands for several texts, the set's own hash tells which one is meant.
    return add_columns(found, "text", "own binary, values array<long>", start, ["node"]).where("own = node").select("node", "values").dropDuplicates(["node"])


def _likely(similarity: Column, percent: int) -> Column:
    """Whether an estimate is within five standard errors of the threshold, or above."""
    return similarity >= percent / 100 - 5 * 0.033


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked when their distinct ``width``-word shingles have
    100 * intersection >= ``percent`` * union; ``component_id`` is the smallest
    doc_id reachable over links, and a document is kept when that is itself. A
    text of fewer words is one shingle; NULL and blank texts have none and link
    with nothing. Repeated rows fall in one component and all carry its flag.
    Rows without a doc_id take part under no id: their component is that of
    their copies, or NULL. Other columns are left out.
    """
    sketches = stored(sketch(docs, width), "sketches")
    nodes = sketches.where("node is not null and doc_id is not null").groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "bits", "bands")).alias("first"))
    nodes = stored(nodes.select("node", "first.*"), "nodes")
    members = with_leads(nodes.select("node", F.explode("bands").alias("group")))
    sets = stored(_full_sets(docs, nodes.select("doc_id", "node").join(members.select("node").distinct(), "node", "semi"), width), "shingle-sets")

    facts = nodes.select("node", F.col("n_shingles").alias("n"), "bits", "bands")
    near = estimated_similarity(F.col("a_bits"), F.col("b_bits"))
    alike = (F.greatest("a_n", "b_n") * percent <= 100 * F.least("a_n", "b_n")) & _likely(near, percent)
    # Of the bands that two nodes share, the first one alone brings them together.
    shared = F.filter(F.zip_with("a_bands", "b_bands", lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    labels = linked_components(members, facts, sets, percent, alike, near, F.get(shared, F.lit(0)) == F.col("a_group"))

    whole = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "node").join(whole.select("node", "component").join(least, "component").drop("component"), "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def deduplicate(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``: the one with the smallest doc_id.

    Documents without words all stay, and so do rows without a doc_id. Of rows
    that repeat the kept doc_id, one stays.
    """
    repeats = near_duplicates(docs, width, percent).where("not kept and doc_id is not null").select("doc_id").distinct()
    left = docs.join(repeats, "doc_id", "anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")).select(*docs.columns)
