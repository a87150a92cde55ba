"""Licence scan: notice phrases and identifier tags found with Aho-Corasick, expressions evaluated.

All phrases are searched for at once in the normalised words of a text. Where
an identifier tag stands, the expression behind it (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) is parsed with a shunting-yard pass and evaluated
against a list of permitted licences.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from kingside.llm.text import add_columns, alphanumeric_words, texts_of

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notice phrases.
NOTICE_PHRASES = {
    "bsd license": "bsd",
    "boost software license": "boost",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons": "creative-commons",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "proprietary",
}
#: Phrases that show a licence being granted rather than mentioned.
GRANTS = ("licensed under", "released under", "distributed under", "permission is hereby granted", "redistribution and use in")
TAG = "spdx license identifier"

#: First parts of the identifiers that a permissive-only corpus may hold.
PERMITTED = ("mit", "apache", "bsd", "isc", "boost", "bsl", "cc0", "cc-by", "unlicense", "zlib")

_EXPRESSION = re.compile(r"SPDX-License-Identifier\s*:\s*([^\r\n]{1,1000})", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}


def parse_expression(expression: str) -> list[str] | None:
    """The expression in postfix order (shunting yard), or None when it isn't well formed.

    ``with`` binds tighter than ``and``, which binds tighter than ``or``. The
    expression ends where two identifiers follow each other, as when prose follows.
    """
    out: list[str] = []
    stack: list[str] = []
    operand = False  # whether the last token completed an operand
    for token in _TOKEN.findall(expression.lower()):
        if token in _RANK:
            if not operand:
                return None
            while stack and stack[-1] != "(" and _RANK[stack[-1]] >= _RANK[token]:
                out.append(stack.pop())
            stack.append(token)
            operand = False
        elif token == ")":
            if not operand or "(" not in stack:
                return None
            while (top := stack.pop()) != "(":
                out.append(top)
        elif operand:
            break
        elif token == "(":
            stack.append(token)
        else:
            out.append(token)
            operand = True
    if not operand or "(" in stack:
        return None
    return out + stack[::-1]


def is_permitted(licence: str, permitted: tuple[str, ...] = PERMITTED) -> bool:
    """Whether an identifier is one of the permitted families; non-commercial and share-alike variants are not."""
    family = any(licence == p or licence.startswith(f"{p}-") for p in permitted)
    return family and not re.search(r"-(nc|sa|nd)\b", licence)


def evaluate(postfix: list[str], permitted: tuple[str, ...] = PERMITTED) -> bool:
    """Whether the expression lets a permitted licence apply: any side of or, both sides of and.

    An exception (the right side of with) only adds permissions, so its licence decides.
    """
    values: list[bool] = []
    for token in postfix:
        if token in _RANK:
            right, left = values.pop(), values.pop()
            values.append(left or right if token == "or" else left and right if token == "and" else left)
        else:
            values.append(is_permitted(token, permitted))
    return values[0]


def identifiers(postfix: list[str]) -> list[str]:
    """The licences an expression names, without the exceptions."""
    stack: list[list[str]] = []
    for token in postfix:
        if token in _RANK:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left + right)
        else:
            stack.append([token])
    return stack[0]


def _phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, *GRANTS, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes, phrases: ahocorasick.Automaton, permitted: tuple[str, ...] = PERMITTED) -> tuple:
    """One text's row of what ``scan_licenses`` adds."""
    words = alphanumeric_words(text)
    joined = f" {b' '.join(words).decode()} "
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    found: set[str] = set()
    position = counted = 0
    for end, phrase in phrases.iter(joined):
        found.add(phrase)
        if phrase in BASE_PHRASES:
            # Spaces before a word's own leading one give its number.
            words_before = end - len(phrase) - 1
            counted += joined.count(" ", position, words_before) if words_before >= position else -joined.count(" ", words_before, position)
            position = words_before
            starts.append(counted)
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            labels.add(NOTICE_PHRASES[phrase])
    expressions = []
    if TAG in found:
        expressions = [p for m in _EXPRESSION.finditer(text.decode()) if (p := parse_expression(m[1]))]
        labels.update(name for p in expressions for name in identifiers(p))
    labels |= base
    if expressions:
        allowed, score = all(evaluate(p, permitted) for p in expressions), 1.0
    else:
        allowed = all(is_permitted(name, permitted) for name in labels) if labels else None
        score = 0.9 if labels and not found.isdisjoint(GRANTS) else 0.5 if labels else 0.0
    return len(words), starts, sorted(base), sorted(labels), allowed, score


def scan_licenses(docs: DataFrame, permitted: tuple[str, ...] = PERMITTED, keep: list[str] | None = None) -> DataFrame:
    """Add what each whole ``text`` says about its licence.

    ``n_words``; ``places`` (word number of each base phrase, in order);
    ``base_labels`` and ``labels`` (sorted, distinct; the latter with further
    phrases and tagged identifiers); ``permitted`` (whether the licences allow
    use, NULL when none is named); ``score`` (1 for a tagged expression, 0.9
    for a notice that grants a licence, 0.5 for a mention, 0 for none). NULL
    counts as empty: no words, no labels. Repeated rows are scanned each; columns
    of the same names are replaced.
    """

    def start() -> Callable[[pa.Array], list]:
        phrases = _phrases()

        def apply(texts: pa.Array) -> list:
            rows = [scan_text(t or b"", phrases, permitted) for t in texts_of(texts)]
            return [list(c) for c in zip(*rows)] if rows else [[]] * 6

        return apply

    added = "n_words long, places array<long>, base_labels array<string>, labels array<string>, permitted boolean, score double"
    return add_columns(docs, "text", added, start, keep)
