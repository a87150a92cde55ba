"""Passages that repeat across documents, found by compact windows of token min-hashes.

For each of several hash functions a Cartesian tree over a text's tokens (runs
of five words) gives the compact windows: for each token that is the least of
some long enough stretch, the widest interval in which it stays the least. All
those stretches share a signature, so a text needs few windows, not one per
stretch. Words that repeat over and over, where each token is the least of some
stretch, need few windows too: only as many as reach each stretch. Where several documents have windows with the same least token, the
words around it are compared, and each place takes the earliest document that
shares a passage there. The full texts then tell how far the passage reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kingside.llm.minhash import WordHashes
from kingside.llm.tables import release_shuffles, stored
from kingside.llm.text import add_columns, alphanumeric_words, texts_of

WIDTH = 5
#: Words that a passage has at least.
LEAST_WORDS = 50
HASHES = 4
#: Words on either side of a shared token that tell whether a passage lies there.
REACH = LEAST_WORDS
#: Words that may be inserted or deleted on either side of a shared token, all in all, until the next one takes over.
DRIFT = WIDTH - 1
#: Places that are compared at a time.
_BLOCK = 4096
_FACTORS = np.random.default_rng(9).integers(0, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Center, left and right (inclusive) of each node of the Cartesian tree that spans ``least`` tokens or more.

    The centers are the minima of all stretches of ``least`` tokens. A node's
    nearest smaller neighbours span at least as much, so a stack over the
    centers alone finds the bounds.
    """
    n = len(values)
    if n < least:
        return (np.empty(0, np.int64),) * 3
    keyed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < least:
        step = min(span, least - span)
        keyed = np.minimum(keyed[: len(keyed) - step], keyed[step:])
        span += step
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    centers = (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(centers)
    centers, ranks = centers[order].tolist(), keyed[order].tolist()
    left, right, stack = [0] * len(centers), [n - 1] * len(centers), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            right[stack.pop()] = centers[i] - 1
        left[i] = centers[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return np.array(centers), np.array(left), np.array(right)


def reaching_centers(values: np.ndarray, centers: np.ndarray, least: int) -> np.ndarray:
    """``centers`` without most of those amid words that repeat over and over.

    There each repetition has a center with the same surroundings. The first and
    the last one stay, as passages may start or end with the repetitions, and of
    the others enough for each stretch of ``least`` tokens.
    """
    if len(centers) < 3:
        return centers
    keys, apart = values[centers], np.diff(centers)
    sums = np.diff(np.append(np.uint64(0), np.cumsum(values))[centers])
    same = keys[1:] == keys[:-1]
    inner = np.zeros(len(centers), dtype=bool)
    inner[1:-1] = same[1:] & same[:-1] & (apart[1:] == apart[:-1]) & (sums[1:] == sums[:-1])
    number = np.arange(len(centers))
    since = number - np.maximum.accumulate(np.where(inner, 0, number))
    every = np.maximum(1, least // np.append(1, apart))
    return centers[~inner | (since % every == 0)]


def _tokens(words: np.ndarray) -> np.ndarray:
    runs = np.zeros(max(0, len(words) - WIDTH + 1), dtype=np.uint64)
    for k in range(WIDTH):
        runs = (runs ^ words[k : k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(32)
    return runs


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, words, windows) of each text: 16 bits of each word, never 0, and the centers of its compact windows."""

    def start() -> Callable[[pa.Array], list]:
        hashes = WordHashes()

        def apply(texts: pa.Array) -> list:
            offsets, keys, centers, short = [0], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
            for text in texts_of(texts):
                words = hashes.of(alphanumeric_words(text or b""))
                short.append(((words >> np.uint64(48)).astype(np.uint16) | np.uint16(1)).tobytes())
                tokens = _tokens(words)
                for factor in _FACTORS:
                    values = tokens * factor
                    least = LEAST_WORDS - WIDTH + 1
                    centers.append(reaching_centers(values, compact_windows(values, least)[0], least))
                    keys.append(values[centers[-1]])
                offsets.append(offsets[-1] + sum(map(len, keys[-HASHES:])))
            fields = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(centers).astype(np.int32))]
            return [short, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "center"]))]

        return apply

    return add_columns(docs.where("doc_id is not null"), "text", "words binary, windows array<struct<key:long,center:int>>", start, ["doc_id"])


def _with_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, doc_id, center, context) of each of a text's ``places``; the context is cut from the text's ``words``, with 0 beyond them."""
    around = np.arange(2 * REACH + WIDTH)
    made: list[pa.RecordBatch] = []
    for batch in batches:
        places = batch.column("places")
        for i, words in enumerate(batch.column("words").to_pylist()):
            short = np.pad(np.frombuffer(words, dtype=np.uint16), (REACH, REACH + WIDTH))
            own = places[i].values
            keys, centers = own.field("key"), own.field("center").to_numpy()
            # Where an id stands for several texts, a place may lie beyond the end of this one.
            inside = np.flatnonzero(centers + len(around) <= len(short))
            for first in range(0, len(inside), _BLOCK):
                part = inside[first : first + _BLOCK]
                context = short[centers[part][:, None] + around]
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * (2 * len(around)))
                columns = [keys.take(pa.array(part)), pa.repeat(batch.column("doc_id")[i], len(part)), pa.array(centers[part])]
                columns.append(pa.Array.from_buffers(pa.binary(), len(part), [None, ends.buffers()[1], pa.py_buffer(context.tobytes())]))
                made.append(pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "center", "context"]))
                if sum(b.num_rows for b in made) >= _BLOCK or len(made) >= 500:
                    yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                    made = []
    if made:
        yield from pa.Table.from_batches(made).combine_chunks().to_batches()


def _equal_words(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which words of x equal those of y at the same place, or in runs of WIDTH words at most DRIFT places away.

    Works on the last axis of arrays of one shape. 0 stands for no word.
    """
    same = (x == y) & (x != 0)
    n = x.shape[-1]
    for shift in range(1, min(DRIFT, n - WIDTH) + 1):
        for a, b, at in ((x[..., shift:], y[..., :-shift], shift), (x[..., :-shift], y[..., shift:], 0)):
            equal = (a == b) & (a != 0)
            runs = equal[..., : n - shift - WIDTH + 1].copy()
            for k in range(1, WIDTH):
                runs &= equal[..., k : k + runs.shape[-1]]
            for k in range(WIDTH):
                same[..., at + k : at + k + runs.shape[-1]] |= runs
    return same


def _most_equal_words(x: np.ndarray, y: np.ndarray, same: np.ndarray) -> np.ndarray:
    """For each row an upper bound of the words that ``_equal_words`` finds, from those at the ``same`` place and few others.

    A run of WIDTH words or more holds a word at a multiple of WIDTH - 1 and the
    one after it, and reaches less than WIDTH words beyond such pairs.
    """
    step = WIDTH - 1
    first, second = x[:, :-1:step], x[:, 1::step]
    padded = np.pad(y, ((0, 0), (DRIFT, DRIFT)))
    pairs = np.zeros(first.shape, dtype=bool)
    for at in (a for a in range(2 * DRIFT + 1) if a != DRIFT):
        shifted = padded[:, at : at + x.shape[1]]
        pairs |= (first == shifted[:, :-1:step]) & (second == shifted[:, 1::step])
    most = np.count_nonzero(same, axis=1) + 2 * step * np.count_nonzero(pairs, axis=1)
    likely = np.flatnonzero(most * 5 >= LEAST_WORDS * 4)
    near, covered = np.repeat(pairs[likely], step, axis=1), same[likely]
    covered[:, :-1] |= near
    covered[:, 1:] |= near
    covered[:, : -step] |= near[:, step - 1 :]
    most[likely] = np.count_nonzero(covered, axis=1)
    return most


def passage_around(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row of two arrays of contexts, whether a passage lies around the token in their middle."""
    same = (x == y) & (x != 0)
    found = _reaches_far(same)
    # Words may have been inserted or deleted between the others.
    rest = np.flatnonzero(~found)
    rest = rest[_most_equal_words(x[rest], y[rest], same[rest]) * 5 >= LEAST_WORDS * 4]
    found[rest] = _reaches_far(_equal_words(x[rest], y[rest]))
    return found


def _reaches_far(same: np.ndarray) -> np.ndarray:
    """Whether the equal words around the middle of each row make a passage."""
    found = np.zeros(len(same), dtype=bool)
    likely = np.flatnonzero(np.count_nonzero(same, axis=1) * 5 >= LEAST_WORDS * 4)
    same = same[likely]

    def reached(side: np.ndarray) -> np.ndarray:
        """Equal words from the first column on, up to a gap of WIDTH words or more."""
        near = np.pad(side, ((0, 0), (0, WIDTH)))
        going = near[:, : side.shape[1] + 1].copy()
        for k in range(1, WIDTH):
            going[:, : side.shape[1] + 1 - k] |= near[:, k : side.shape[1] + 1]
        return going.argmin(axis=1)

    left, right = reached(same[:, REACH - 1 :: -1]), reached(same[:, REACH + WIDTH :])
    columns = np.arange(same.shape[1])
    within = (columns >= REACH - left[:, None]) & (columns < REACH + WIDTH + right[:, None])
    length = left + WIDTH + right
    found[likely] = (length >= LEAST_WORDS) & (np.count_nonzero(same & within, axis=1) * 5 >= length * 4)
    return found


def earliest_matches(keys: np.ndarray, docs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """For each place the first one with its key that shares a passage around it and is in an earlier document, or -1.

    The places are sorted by key and document. All groups advance together: a
    place that differs from one candidate goes on to the next, until one matches
    or none is left.
    """
    found = np.full(len(keys), -1)
    candidates = np.searchsorted(keys, keys)
    left = np.arange(len(keys))
    while len(left := left[docs[candidates[left]] != docs[left]]):
        blocks = [left[k : k + _BLOCK] for k in range(0, len(left), _BLOCK)]
        matched = np.concatenate([passage_around(contexts[b], contexts[candidates[b]]) for b in blocks])
        found[left[matched]] = candidates[left[matched]]
        left = left[~matched]
        candidates[left] += 1
    return found


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, center, source, source_center) from places sorted by key, document and center; whole groups at a time."""

    def match(table: pa.Table) -> pa.RecordBatch:
        keys, docs, centers = (table.column(c).to_numpy() for c in ("key", "doc_id", "center"))
        contexts = np.frombuffer(b"".join(table.column("context").to_pylist()), dtype=np.uint16).reshape(len(keys), -1)
        found = earliest_matches(keys, docs, contexts)
        at = np.flatnonzero(found >= 0)
        columns = [docs[at], centers[at], docs[found[at]], centers[found[at]]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "center", "source", "source_center"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column("key")[-1].as_py() != keys[0]:
            yield match(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield match(pa.Table.from_batches(held))


def _shift(x: np.ndarray, y: np.ndarray, i: int, j: int) -> int:
    """How far from y[j] the words stand that x has from i on."""
    near = [s for s in sorted(range(-DRIFT, DRIFT + 1), key=abs) if 0 <= j + s <= len(y) - WIDTH]
    return max(near, key=lambda s: np.count_nonzero(x[i : i + WIDTH] == y[j + s : j + s + WIDTH]), default=0)


def matching_stretches(x: np.ndarray, y: np.ndarray, places: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(first, end, offset) of the passages x[first:end] that y has too, from y[first - offset] on.

    ``places`` are positions in x and y of tokens that passages lie around. A
    passage reaches as far as equal words do, with gaps of fewer than WIDTH
    words, and four fifths of it are equal. Up to DRIFT words may be inserted or
    deleted on the way from a place; beyond, the passage goes on from the next
    place, and what overlaps is joined.
    """
    x, y = np.pad(x, DRIFT + WIDTH), np.pad(y, DRIFT + WIDTH)
    found: list[tuple[int, int, int]] = []
    last = 0
    for center, source_center in sorted((a + DRIFT + WIDTH, b + DRIFT + WIDTH) for a, b in places):
        if any(first <= center < end for first, end, _ in found):
            continue
        offset = center - source_center
        low, high = max(0, offset), min(len(x), len(y) + offset)
        equal = np.flatnonzero(_equal_words(x[low:high], y[low - offset : high - offset])) + low
        gaps = np.flatnonzero(np.diff(equal) > WIDTH) + 1
        at = np.searchsorted(equal, center)
        k = np.searchsorted(gaps, at, "right")
        run = equal[gaps[k - 1] if k else 0 : gaps[k] if k < len(gaps) else None]
        # Where too few words are equal, the part around the token is left after a cut at the widest gap.
        while len(run) and run[-1] + 1 - run[0] >= LEAST_WORDS:
            if 5 * len(run) >= 4 * (run[-1] + 1 - run[0]):
                first, end = int(run[0]), int(run[-1]) + 1
                if found and first < found[-1][1] and abs(offset - last) <= 2 * DRIFT:
                    found[-1] = (found[-1][0], max(end, found[-1][1]), found[-1][2])
                else:
                    found.append((first, end, offset - _shift(x, y, first, first - offset)))
                last = offset
                break
            cut = int(np.diff(run).argmax()) + 1
            run = run[:cut] if center < run[cut] else run[cut:]
    return [(first - DRIFT - WIDTH, end - DRIFT - WIDTH, offset) for first, end, offset in found]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word, source_doc_id, source_first_word) of passages that an earlier document holds too.

    A passage has LEAST_WORDS words or more, four fifths of them equal at equal
    distance. Each is reported against the earliest document (by doc_id) that
    shares it, so a passage in a thousand documents gives about a thousand rows,
    and every document that holds it is named. NULL and short texts have no
    passages; repeats within one doc_id don't count.
    """
    hashed = stored(_windows(docs), "compact-windows")
    windows = hashed.select("doc_id", F.inline("windows"))
    shared = windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last").select("key")
    # Each step's results are stored, so that the disks need not hold the shuffles of all steps at once.
    places = stored(windows.join(shared, "key").groupBy("doc_id").agg(F.collect_set(F.struct("key", "center")).alias("places")), "shared-places")
    release_shuffles(docs.sparkSession)
    contexts = hashed.select("doc_id", "words").join(places, "doc_id").select("doc_id", "words", "places").mapInArrow(_with_contexts, "key long, doc_id long, center int, context binary")
    sorted_places = contexts.repartition("key").sortWithinPartitions("key", "doc_id", "center")
    matched = sorted_places.mapInArrow(_matched, "doc_id long, center int, source long, source_center int")
    pairs = stored(matched.groupBy("doc_id", "source").agg(F.collect_set(F.struct("center", "source_center")).alias("places")), "passage-pairs")
    release_shuffles(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("text is not null")
    sources = pairs.join(texts.select(F.col("doc_id").alias("source"), F.col("text").alias("source_text")), "source")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            texts = zip(texts_of(batch.column("text")), texts_of(batch.column("source_text")))
            for i, both in enumerate(texts):
                x, y = (hashes.of(alphanumeric_words(t)) for t in both)
                found = matching_stretches(x, y, [tuple(p.values()) for p in batch.column("places")[i].as_py()])
                rows += [(batch.column("doc_id")[i].as_py(), a, b, batch.column("source")[i].as_py(), a - o) for a, b, o in found]
            names = ["doc_id", "first_word", "end_word", "source_doc_id", "source_first_word"]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    joined = sources.join(texts, "doc_id").select("doc_id", "source", "places", "text", "source_text")
    found = joined.mapInArrow(run, "doc_id long, first_word int, end_word int, source_doc_id long, source_first_word int")
    # A token near a passage's edge may be least in later texts only, which then meet without the earliest one.
    earlier = "exists(found, q -> q.source_doc_id < p.source_doc_id and q.first_word <= p.first_word and q.end_word >= p.end_word)"
    of_text = found.groupBy("doc_id").agg(F.collect_set(F.struct(*found.columns[1:])).alias("found"))
    return of_text.select("doc_id", F.expr(f"inline(filter(found, p -> not {earlier}))"))
