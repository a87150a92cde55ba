"""Benchmark decontamination with a generalised suffix automaton over words.

The automaton accepts every run of words that occurs in any benchmark item.
Reading a document word by word, it knows at each word the longest run ending
there that some item also holds, in time proportional to the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kingside.llm.text import add_columns, alphanumeric_words, texts_of
from kingside.session import cut_lineage

#: Consecutive words that make a match; an item with fewer words must occur whole.
WINDOW = 10
#: Benchmark text (bytes) that one automaton takes; a larger benchmark is matched in several passes.
PASS_BYTES = 1 << 20

FOUND = ("n_words", "spans", "item_ids", "longest")
SPANS = "array<struct<first:int,end:int>>"

#: A word in the UTF-8 bytes of a text, as alphanumeric_words cuts it.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class SuffixAutomaton:
    """All runs of words of a set of items, with the items in which each window occurs."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = [(item, self._add(words)) for item, words in items if words]
        #: Items by the state that holds a full window, and (words, item) by the state of a short item.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        self.shortest = min([window, *(len(words) for _, words in items if words)])
        for item, words in ends:
            if len(words) < window:
                self.short.setdefault(self._follow(words), set()).add((len(words), item))
                continue
            state = length = 0
            for word in words:
                state, length = self.next[state][word], length + 1
                if length >= window:
                    state = self.window_state(state)
                    length = window
                    self.items.setdefault(state, set()).add(item)

    def _follow(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the run that ``word`` makes after ``state``, cloned from ``target`` where that also holds longer runs."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, words: list[bytes]) -> list[bytes]:
        last = 0
        for word in words:
            if (known := self.next[last].get(word)) is not None:
                last = self._split(last, word, known)
                continue
            made, state = self._new(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = made
                state = self.link[state]
            if state >= 0:
                self.link[made] = self._split(state, word, self.next[state][word])
            last = made
        return words

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of the runs in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str], int]:
        """Spans of matched words (first, last + 1), the items matched, and the longest match."""
        spans: list[list[int]] = []
        found: set[str] = set()
        follow, link, lengths, shortest = self.next, self.link, self.length, self.shortest
        state = length = longest = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                length = lengths[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            if length >= shortest:
                reach = self._matches(state, length, found)
                if reach:
                    longest = max(longest, reach)
                    first = i + 1 - reach
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, i + 1])
        return spans, found, longest

    def _matches(self, state: int, length: int, found: set[str]) -> int:
        """Add the items whose windows end here; how many words back the longest of them reaches."""
        reach = 0
        if length >= self.window:
            reach = length
            found |= self.items[self.window_state(state)]
        if self.short:
            while state > 0:
                for words, item in self.short.get(state, ()):
                    if words <= length:
                        reach = max(reach, words)
                        found.add(item)
                state = self.link[state]
        return reach


def _passes(items: DataFrame, pass_bytes: int) -> list[list[tuple[str, bytes]]]:
    """The benchmark's items in groups of about ``pass_bytes``, each small enough for one automaton."""
    rows = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    n = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    groups = rows.withColumn("pass", F.pmod(F.xxhash64("item", "text"), F.lit(n)))
    return [[(r.item, r.text.encode()) for r in groups.where(F.col("pass") == k).collect()] for k in range(n)]


def cut_spans(text: bytes, spans: list[dict[str, int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, start = [], 0
    for span in spans:
        kept.append(text[start : words[span["first"]][0]])
        start = words[span["end"] - 1][1]
    return b"".join([*kept, text[start:]]).decode()


def _scan(docs: DataFrame, group: list[tuple[str, bytes]], window: int, keep: list[str] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(group)

    def start() -> Callable[[pa.Array], list]:
        automaton = SuffixAutomaton([(item, alphanumeric_words(t)) for item, t in shared.value], window)

        def apply(texts: pa.Array) -> list:
            rows = []
            for t in texts_of(texts):
                words = alphanumeric_words(t or b"")
                spans, found, longest = automaton.scan(words)
                rows.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(found), longest))
            return [list(c) for c in zip(*rows)] if rows else [[], [], [], []]

        return apply

    return add_columns(docs, "text", f"n_words long, spans {SPANS}, item_ids array<string>, longest int", start, keep)


def _merged(spans: Column) -> Column:
    """Spans in order, with overlapping and touching ones joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (last["end"] >= span["first"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.lit([]).cast(SPANS), add)


def find_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES, keep: list[str] | None = None
) -> DataFrame:
    """Where each document repeats benchmark items: ``n_words``, ``spans``, ``item_ids`` and ``longest``.

    ``docs`` has a ``text`` column and ``items`` has ``item_id`` and ``text``. A
    span (first word, last word + 1) covers words inside runs of ``window``
    words that an item also holds; an item of fewer words must occur whole.
    NULL and empty texts have no words and match nothing; repeated items and
    items without words add nothing; without items no document matches. Other
    columns pass through (``keep`` picks some); any of those four names are
    replaced. A benchmark of over ``pass_bytes`` takes several passes.
    """
    first, *rest = _passes(items, pass_bytes)
    found = _scan(docs, first, window, keep if keep is None or not rest else [*keep, "text"])
    for group in rest:
        # Cutting the lineage lets go of the last automaton before the next one is built.
        earlier = cut_lineage(found.withColumnsRenamed({"spans": "_spans", "item_ids": "_item_ids", "longest": "_longest"}))
        found = _scan(earlier, group, window, None).select(
            *[c for c in found.columns if c not in ("spans", "item_ids", "longest")],
            _merged(F.concat("_spans", "spans")).alias("spans"),
            F.array_sort(F.array_union("_item_ids", "item_ids")).alias("item_ids"),
            F.greatest("_longest", "longest").alias("longest"),
        )
    return found if keep is None else found.select(*keep, *FOUND)


def words_in(spans: str) -> Column:
    """Number of words in the spans of a column."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Documents without benchmark passages, with the columns of ``docs``.

    Every matched span is cut from its text. A document with more than
    ``max_coverage`` of its words in spans goes whole. NULL, empty and clean
    texts stay as they are, and ``n_chars`` follows the text where there is one.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_spans(t.encode(), s) if s is not None and len(s) else t for t, s in zip(texts, spans)], dtype=object)

    # The scan's columns stand under names of their own, so a document column called spans survives.
    held = docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns if c in FOUND})
    found = find_matches(held, items, window)
    left = found.where(words_in("spans") <= max_coverage * F.col("n_words")).withColumn("text", cut("text", "spans"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*[F.col(f"doc_{c}" if c in FOUND else c).alias(c) for c in docs.columns])
