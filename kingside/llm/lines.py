"""Near-duplicate lines across a corpus, by an exact set-similarity join.

A line's tokens are its runs of five words. They are ordered by rarity, as the
counts of their words suggest it, so two lines that share four fifths of their
tokens must share one among the first fifth of either (prefix filter). Only
lines that do are compared. Each first meets one line of its groups; those left apart
are ordered once more by the true counts of their tokens, and compared if their
lengths and the places of the shared token still allow that much overlap.

Most of these first tokens stand in one line only. They are told apart before
any row is made of them: tasks deal them over buckets of bounded size, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kingside.llm.links import linked_components, with_leads
from kingside.llm.tables import release_shuffles, stored
from kingside.llm.text import ALPHANUMERIC, hashed_words, parts, texts_of

WIDTH = 5
#: Words are counted in a table of fixed size, whatever the vocabulary; words that share a place only blur the order.
COUNT_BITS = 17
#: Lines with fewer letters and digits (in UTF-8 bytes) recur by chance, such as headings and separators, and are left alone.
LEAST_LETTERS = 10
#: How a block's tokens are sorted: by line, then rarity, then the top of their hash.
LINE_BITS, RARITY_BITS = 22, 12
HASH_BITS = 64 - LINE_BITS - RARITY_BITS
#: Bytes of text worked on at a time, cut between lines.
BLOCK_BYTES = 1 << 18
#: Bytes of text taken from a batch at a time.
PART_BYTES = 1 << 21
#: Words of text whose first tokens share a bucket, about.
BUCKET_WORDS = 1 << 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Like alphanumeric_words, but line breaks stay.
_KEEP_LINES = bytes(10 if c == 10 else x for c, x in enumerate(ALPHANUMERIC))


def _places(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document of each line, its number there, bytes of all lines) for blocks of about BLOCK_BYTES, or of one longer line."""
    held: list[tuple[int, int, int, bytes]] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        document, first, count = (np.array([h[k] for h in held]) for k in range(3))
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        return np.repeat(document, count), number, np.frombuffer(b"\n".join(h[3] for h in held), dtype=np.uint8)

    size = 0
    for i, text in enumerate(texts):
        text, start, line = (text or b"").translate(_KEEP_LINES), 0, 0
        while start <= len(text):
            end = text.find(b"\n", start + BLOCK_BYTES)
            piece = text[start : end if end >= 0 else len(text)]
            if held and size + len(piece) > BLOCK_BYTES:
                yield block()
                held, size = [], 0
            held.append((i, line, piece.count(b"\n") + 1, piece))
            size += len(piece) + 1
            start, line = start + len(piece) + 1, line + held[-1][2]
    if held:
        yield block()


def word_rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Logarithms of the word counts of all texts, by the top bits of a word's hash, and the number of all words.

    Each task adds up its counts before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                for *_, text in _blocks(texts_of(part.column("text"))):
                    counts += np.bincount(_places(hashed_words(text)[0]), minlength=1 << COUNT_BITS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["place", "n"])

    counted = docs.select("text").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(1 << COUNT_BITS, dtype=np.float32)
    table[counted["place"]] = np.log2(counted["n"].astype(float) + 1)
    return table, int(counted["n"].sum())


def _tokens(hashes: np.ndarray, rarity: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, rarity, line) of the tokens of lines with ``counts`` words of these hashes and rarities.

    A line of fewer than WIDTH words is one token.
    """
    ends = np.cumsum(counts)
    line = np.repeat(np.arange(len(counts)), counts)
    made = []
    for width in range(1, WIDTH + 1):
        if width == WIDTH:
            first = np.arange(max(0, len(hashes) - WIDTH + 1))
            first = first[line[first] == line[first + WIDTH - 1]]
        else:
            first = (ends - counts)[counts == width]
        run, rare = np.full(len(first), width, dtype=np.uint64), np.zeros(len(first), dtype=np.float32)
        for k in range(width):
            run = (run ^ hashes[first + k]) * _MIX
            run ^= run >> np.uint64(32)
            rare += rarity[first + k]
        made.append((run, np.minimum(rare * 16, (1 << RARITY_BITS) - 1).astype(np.uint64), line[first]))
    return tuple(np.concatenate(c) for c in zip(*made))


def _token_sets(texts: list[bytes | None], rarity: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of lines: document, line number, set hash, set size, where the set starts, and all sets' tokens, rarest first."""
    for document, number, text in _blocks(texts):
        hashes, first, lengths = hashed_words(text)
        line = np.searchsorted(np.flatnonzero(text == 10), first)
        compared = np.bincount(line, lengths, len(number)) >= LEAST_LETTERS
        if not compared.any():
            continue
        hashes, line = hashes[compared[line]], line[compared[line]]
        tokens, rank, line = _tokens(hashes, rarity[_places(hashes)], np.bincount(line, minlength=len(number))[compared])
        line = line.astype(np.uint64)
        # One number sorts every line's tokens by rarity; equal tokens come together.
        order = np.argsort((line << np.uint64(64 - LINE_BITS)) | (rank << np.uint64(HASH_BITS)) | (tokens >> np.uint64(64 - HASH_BITS)))
        tokens, line = tokens[order], line[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1]))
        tokens, line = tokens[new], line[new]
        starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        mixed = tokens * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        node = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
        yield document[compared], number[compared], node.view(np.int64), np.diff([*starts, len(tokens)]), starts, tokens.view(np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _lines(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(doc_id, line, node, n) of each line; node identifies its set of n tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("line int, node long, n int")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                for document, number, node, n, _, _ in _token_sets(texts_of(part.column("text")), shared.value):
                    columns = [part.column("doc_id").take(pa.array(document)), *map(pa.array, (number, node, n))]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _shared_tokens(docs: DataFrame, rarity: np.ndarray, percent: int, buckets: int) -> DataFrame:
    """(group, node) of what several different lines hold, among the tokens that a similar line must share one of.

    Within a bucket, 32 bits tell tokens apart. Two that agree by chance only bring
    together lines that are then found to differ.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
                for _, _, node, n, starts, tokens in _token_sets(texts_of(part.column("text")), shared.value):
                    first = n - (percent * n + 99) // 100 + 1
                    held.append((tokens[_ranges(starts, first)], np.repeat(node, first)))
                tokens, nodes = (np.concatenate(c) for c in zip(*held))
                bucket = ((tokens.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
                columns = [[x.tobytes() for x in np.split(c[order], cuts)] for c in (tokens.astype(np.uint32), nodes)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "tokens", "nodes"])

    def compare(bucket: pa.Table) -> pa.Table:
        tokens, nodes = (np.frombuffer(b"".join(bucket[c].to_pylist()), dtype=t) for c, t in (("tokens", np.uint32), ("nodes", np.int64)))
        order = np.lexsort((nodes, tokens))
        tokens, nodes = tokens[order], nodes[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1]))[: len(tokens)]
        tokens, nodes = tokens[new], nodes[new]
        same = np.append(tokens[1:] == tokens[:-1], False)[: len(tokens)]
        several = same | np.append(False, same)[: len(tokens)]
        return pa.table({"group": (bucket["bucket"][0].as_py() << 32) + tokens[several].astype(np.int64), "node": nodes[several]})

    dealt = docs.select("text").mapInArrow(deal, "bucket int, tokens binary, nodes binary")
    return dealt.groupBy("bucket").applyInArrow(compare, "group long, node long")


def _full_sets(docs: DataFrame, rarity: np.ndarray, wanted: DataFrame) -> DataFrame:
    """(node, values) with all tokens of the lines in ``wanted`` (doc_id, nodes); a line that its document repeats may come again."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PART_BYTES):
                asked = part.column("nodes").flatten().to_numpy()
                for _, _, node, n, starts, tokens in _token_sets(texts_of(part.column("text")), shared.value):
                    # A line may come several times, also in the next block.
                    keep = np.unique(node, return_index=True)[1]
                    keep = keep[np.isin(node[keep], asked)]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n[keep])).astype(np.int32)), pa.array(tokens[_ranges(starts[keep], n[keep])]))
                    yield pa.RecordBatch.from_arrays([pa.array(node[keep]), lists], names=["node", "values"])

    rows = docs.select("doc_id", "text").where("text is not null").join(wanted.hint("shuffle_hash"), "doc_id")
    return rows.mapInArrow(run, "node long, values array<long>")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line, class_doc_id, class_line, repeats) for every line of LEAST_LETTERS letters and digits or more.

    Lines are linked when they share at least ``percent`` of their distinct
    tokens' union. A class holds what links connect; it is named after its first
    line (by doc_id, then line number from 0), and all later ones repeat it.
    Rows with one doc_id count as one document; NULL ids and texts have no lines.
    """
    rarity, words = word_rarity(docs)
    sound = docs.where("doc_id is not null and text is not null")
    lines = stored(_lines(sound, rarity), "lines")
    members = with_leads(stored(_shared_tokens(sound, rarity, percent, words // BUCKET_WORDS + 1), "shared-tokens"))
    found = lines.join(members.select("node").distinct(), "node", "semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    found = stored(found, "likely-lines")
    nodes = found.select("node", "n")
    sets = stored(_full_sets(docs, rarity, found.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))), "line-tokens")
    release_shuffles(docs.sparkSession)

    a, b = F.col("a_n"), F.col("b_n")
    fits = F.greatest(a, b) * percent <= 100 * F.least(a, b)
    labels = linked_components(members, nodes, sets, percent, fits, F.least(a, b) / F.greatest(a, b), by_rarity=True)

    found = lines.select("doc_id", "line", "node").join(labels, "node", "left").withColumn("class", F.coalesce("component", "node"))
    first = found.groupBy("class").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    return found.join(first, "class").select(
        "doc_id", "line", F.col("first.doc_id").alias("class_doc_id"), F.col("first.line").alias("class_line"), (F.struct("doc_id", "line") != F.col("first")).alias("repeats")
    )


def deduplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without the lines that repeat an earlier one, with the columns of ``docs``.

    A document all of whose lines go is dropped; NULL, empty and untouched texts
    stay as they are. ``n_chars`` follows the text where there is one.
    """
    gone = repeated_lines(docs, percent).where("repeats").groupBy("doc_id").agg(F.collect_set("line").alias("__gone"))
    joined = docs.join(gone, "doc_id", "left")
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    cut = F.col("__gone").isNotNull()
    changed = joined.withColumn("text", F.when(cut, left).otherwise(F.col("text"))).where(~cut | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)
