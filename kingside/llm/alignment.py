"""Two tokenizers' tokens aligned by the bytes they cover, and how often each pair of tokens meets.

A is a byte-level BPE (a tokenizers JSON file), B a SentencePiece model. Both
see a text with a space in front. Where a token of A and one of B end together,
the text is cut; tokens between two cuts form a group, and every A token of a
group is linked with every B token of it.

All texts of a part are merged in lockstep: one state vector holds the current
A and B token of each, and every step moves all of them on by the token that
ends first. Texts that are through leave the vector. Long texts enter as
several stretches, cut at spaces between words, where both tokenizers start anew.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kingside.llm import bpe
from kingside.llm.tables import stored
from kingside.llm.text import parts

#: Characters of a stretch, about, and bytes of text merged at a time.
STRETCH_CHARS, MERGED_BYTES = 4000, 1 << 20
#: Texts of about this many bytes look up their pairs' counts together.
BLOCK_BYTES = 16 << 20
#: Groups with more links than this are summed up by distinct tokens instead of written out.
_WRITTEN_OUT = 4096
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=[A-Za-z0-9])")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself, or one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def rank_file(path: str) -> bytes:
    """The vocabulary of a byte-level BPE in a tokenizers JSON file, as base64 tokens with their ranks.

    Such a vocabulary lists its tokens in the order of their merges, which is
    checked; special tokens are left out, so their strings are ordinary text.
    """
    with open(path, encoding="utf-8") as f:
        known = json.load(f)
    model, alphabet = known["model"], _byte_alphabet()
    special = {t["content"] for t in known["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the tokens of {path} are not in the order of their merges")
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return b"\n".join(base64.b64encode(token) + b" %d" % i for token, i in ranks.items())


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text."""
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return pieces


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and these tokens as text with what may follow them in a list of groups."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.a_whole = bpe.encodings(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_size, pieces = self.a.n_vocab, piece_bytes(self.b)
        self.b_size = len(pieces)
        self.a_lengths = np.zeros(self.a_size, dtype=np.int64)
        for line in ranks.splitlines():
            token, i = line.split()
            self.a_lengths[int(i)] = len(base64.b64decode(token))
        self.b_lengths = np.array([len(p) for p in pieces])
        self.b_bytes = np.array(pieces, dtype=object)
        names = [b"%d%s" % (i, end) for size, ends in ((self.a_size, (b",", b"|")), (self.b_size, (b",", b";"))) for end in ends for i in range(size)]
        self.names = np.array(names, dtype=object)

    def encode(self, stretch: str) -> tuple[np.ndarray, np.ndarray] | None:
        """A's and B's tokens of a stretch with a space in front, or None where B doesn't give it back."""
        text = " " + stretch
        b = np.array(self.b.encode(stretch), dtype=np.int64)
        if b"".join(self.b_bytes[b].tolist()) != text.encode():
            return None
        return np.array(bpe.encode_text(text, self.a, self.a_whole), dtype=np.int64), b


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


def stretches(text: str) -> Iterator[str]:
    """The text in stretches without the spaces between them; both tokenizers put these back in front."""
    start = 0
    while len(text) - start > STRETCH_CHARS and (cut := _BETWEEN_WORDS.search(text, start + STRETCH_CHARS)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def lockstep_groups(a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> np.ndarray:
    """(first A token, end, first B token, end) of every group, in order, of all stretches at once.

    ``a_ends`` and ``b_ends`` are the byte offsets where tokens end, over all
    stretches one after the other; the counts say how many tokens each has.
    """
    last = np.cumsum(a_counts)
    a, b = last - a_counts, np.cumsum(b_counts) - b_counts
    going = a < last
    a, b, last = a[going], b[going], last[going]
    a_cuts, b_cuts = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        together = a_end == b_end
        a_cuts.append(a[together])
        b_cuts.append(b[together])
        going = a < last
        if np.count_nonzero(going) < len(a):
            a, b, last = a[going], b[going], last[going]
    # Every group begins where the one before ends.
    a, b = np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))
    return np.stack([a[:-1], a[1:], b[:-1], b[1:]], axis=1)


def links_of(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(group, A id, B id, times) of the links that the groups make."""
    p, q = groups[:, 1] - groups[:, 0], groups[:, 3] - groups[:, 2]
    small = np.flatnonzero(p * q <= _WRITTEN_OUT)
    counts = (p * q)[small]
    group = np.repeat(small, counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    found = [(group, a[groups[group, 0] + nth // q[group]], b[groups[group, 2] + nth % q[group]], np.ones(len(group), dtype=np.int64))]
    for g in np.flatnonzero(p * q > _WRITTEN_OUT):
        x, x_times = np.unique(a[groups[g, 0] : groups[g, 1]], return_counts=True)
        y, y_times = np.unique(b[groups[g, 2] : groups[g, 3]], return_counts=True)
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(x_times, y_times).ravel()))
    return tuple(np.concatenate(c) for c in zip(*found))


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times[order], first)


@dataclass
class Aligned:
    """What is known of each text of a part; ``pairs`` are A id * B's vocabulary size + B id, with the text's number and how often they are linked."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    texts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def align(texts: list[str | None], both: Tokenizers) -> Aligned:
    """Align all texts; those that are None or empty, or that B doesn't give back, have no tokens."""
    counts = np.zeros((4, len(texts)), dtype=np.int64)
    digests, lost = [sha256() for _ in texts], np.zeros(len(texts), dtype=bool)
    all_pairs = both.a_size * both.b_size
    linked: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def merge(held: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        text = np.array([i for i, _, _ in held])
        a, b = (np.concatenate([h[k] for h in held]) for k in (1, 2))
        a_counts, b_counts = (np.array([len(h[k]) for h in held]) for k in (1, 2))
        groups = lockstep_groups(np.cumsum(both.a_lengths[a]), np.cumsum(both.b_lengths[b]), a_counts, b_counts)
        of_group = np.repeat(text, a_counts)[groups[:, 0]]
        group, x, y, times = links_of(groups, a, b)
        for row, (at, n) in enumerate([(text, a_counts), (text, b_counts), (of_group, None), (of_group[group], times)]):
            counts[row] += np.bincount(at, n, len(texts)).astype(np.int64)
        linked.append(summed(of_group[group] * all_pairs + x * both.b_size + y, times))
        # The tokens' text in order of the groups: A's, then B's, each with what follows it.
        names = np.empty(len(a) + len(b), dtype=np.int64)
        a_group, b_group = (np.repeat(np.arange(len(groups)), groups[:, k + 1] - groups[:, k]) for k in (0, 2))
        a_last, b_last = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        a_last[groups[:, 1] - 1] = b_last[groups[:, 3] - 1] = True
        names[np.arange(len(a)) + groups[a_group, 2]] = a + both.a_size * a_last
        names[np.arange(len(b)) + groups[b_group, 1]] = b + both.b_size * b_last + 2 * both.a_size
        written, ends = both.names[names].tolist(), np.cumsum(a_counts + b_counts)
        for i, first, end in zip(text.tolist(), (ends - a_counts - b_counts).tolist(), ends.tolist()):
            piece = b"".join(written[first:end])[:-1]
            digests[i].update(b";" + piece if i in begun else piece)
            begun.add(i)

    held, size, begun = [], 0, set()
    for i, text in enumerate(texts):
        for stretch in stretches(text) if text else ():
            encoded = both.encode(stretch)
            if encoded is None:
                lost[i] = True
                break
            held.append((i, *encoded))
            size += len(stretch)
            if size >= MERGED_BYTES:
                merge(held)
                held, size = [], 0
    if held:
        merge(held)
    counts[:, lost] = 0
    keys, times = summed(*(np.concatenate(c) for c in zip(*linked)))
    kept = ~lost[keys // all_pairs]
    keys, times = keys[kept], times[kept]
    return Aligned(*counts, ["" if not n else d.hexdigest() for n, d in zip(counts[0], digests)], keys // all_pairs, keys % all_pairs, times)


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """A row for each text with its pairs, and one for each block of texts with how many of them hold each pair (``texts``)."""
    with open(b_path, "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast((rank_file(a_path), f.read()))
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    made = f"block long, {', '.join(f'{c} long' for c in figures)}, groups_sha256 string, pairs array<long>, times array<int>, texts array<long>"
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(made)])
    arrow = to_arrow_schema(schema)

    def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files.value)
        block, size, held = TaskContext.get().partitionId() << 32, 0, []

        def whole() -> pa.RecordBatch:
            pairs, texts = summed(*(np.concatenate(c) for c in zip(*held)))
            row = {"block": [block], "pairs": [pairs], "texts": [texts]}
            return pa.RecordBatch.from_pydict({c: row.get(c, [None]) for c in arrow.names}, schema=arrow)

        for batch in batches:
            for part in parts(batch, "text", BLOCK_BYTES // 8):
                found = align(part.column("text").to_pylist(), both)
                n = np.bincount(found.texts, minlength=part.num_rows)
                columns = [part.column("doc_id"), pa.array([block] * part.num_rows), *(pa.array(getattr(found, c)) for c in figures), pa.array(found.digests)]
                columns += [lists(found.pairs, n), lists(found.times.astype(np.int32), n), pa.nulls(part.num_rows, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], names=arrow.names)
                held.append(summed(found.pairs, np.ones(len(found.pairs), dtype=np.int64)))
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield whole()
                    block, size, held = block + 1, 0, []
        if held:
            yield whole()

    return stored(docs.select("doc_id", "text").mapInArrow(run, schema), "aligned-texts")


def pair_counts(blocks: DataFrame, b_size: int) -> DataFrame:
    """(pair, texts, best) from rows of ``pairs`` and ``texts``: how many texts hold each pair, and whether no pair of its A token is in more."""
    counts = stored(blocks.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("texts").alias("texts")))).groupBy("pair").agg(F.sum("texts").alias("texts")), "pair-counts")
    most = counts.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.max("texts").alias("most"))
    return counts.withColumn("a", F.expr(f"pair div {b_size}")).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def link_statistics(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) for each row of ``docs`` (doc_id, text).

    The first figures count A's and B's tokens, the groups and the links. A pair
    of token ids counts as often as there are texts that hold it linked;
    ``count_sum`` adds that up over a text's links, and ``n_best`` counts the links
    whose pair is the most frequent one of its A token, ties included.
    ``groups_sha256`` digests the groups, written as A's ids, a bar and B's ids,
    with semicolons between groups. NULL and empty texts, and those whose
    tokens of B don't spell them (it may normalise characters), have no tokens:
    their figures are 0 and their digest is ''. Repeated rows count each; other
    columns are left out.
    """
    found = _aligned(docs, a_path, b_path)
    blocks = found.where("texts is not null").select("block", "pairs", "texts")
    counts = pair_counts(blocks, sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size())
    # Each block learns the counts of its own pairs, once for all its texts.
    asked = blocks.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).join(counts, "pair")
    texts = found.where("texts is null").drop("texts")
    schema = StructType([*texts.drop("block", "pairs", "times").schema, *StructType.fromDDL("n_best long, count_sum long")])
    arrow = to_arrow_schema(schema)

    def run(own: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, counts, best = (known[c].to_numpy() for c in ("pair", "texts", "best"))
        own = own.combine_chunks()
        lists = own["pairs"].combine_chunks()
        at, times = np.searchsorted(pairs, lists.flatten().to_numpy()), own["times"].combine_chunks().flatten().to_numpy()
        text = np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
        sums = [np.zeros(len(own), dtype=np.int64) for _ in range(2)]
        if len(at):
            for total, values in zip(sums, (best[at] * times, counts[at] * times)):
                np.add.at(total, text, values)
        for name, total in zip(("n_best", "count_sum"), sums):
            own = own.append_column(name, pa.array(total))
        return own.select(arrow.names).cast(arrow)

    return texts.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(run, schema)
