"""Byte-level BPE: texts to token ids and back, with the tiktoken library and a local rank file.

The rank file is read once and its bytes (under a megabyte for 50,000 tokens)
travel to the tasks, so executors need no copy of it. Long texts are split into
pieces where the split pattern always ends a match, which keeps the result
equal to encoding the text in one call while the library's regular expression
only ever sees short input.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from kingside.llm.text import add_columns

#: How the vocabularies of this kind cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts up to this many characters are encoded in one call; longer ones in pieces of about this size.
PIECE_CHARS = 50_000

#: Unicode's white space, as the split pattern's \s has it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White-space runs that the pattern's look-ahead would take too deep a stack for.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}")
#: A match always ends before white space, and between these ASCII and CJK letters and what follows them here.
_SAFE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[A-Za-z0-9])(?=[!-/:-@])|(?<=[ぁ-ゖ一-龥])(?=[、。，])")


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def encodings(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file's content, and one that takes each text as a single match."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tuple(
        tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={})
        for name, p in (("ranks", pattern), ("ranks-whole", r"(?s).+"))
    )


def _pieces(text: str) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of at least PIECE_CHARS where boundaries allow."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = _SAFE.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, encoding: tiktoken.Encoding, whole: tiktoken.Encoding) -> list[int]:
    """Token ids of one text, the same as ``encoding.encode_ordinary(text)`` at any length."""
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        # All of the run but the last character is one match; that one may lead the next word.
        end = run.end() if run.end() == len(text) else run.end() - 1
        for piece in _pieces(text[start : run.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += whole.encode_ordinary(text[run.start() : end])
        start = end
    for piece in _pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def _int_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(lists) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists) if lists else np.empty(0, np.int32)))


def encode(docs: DataFrame, rank_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int), the tokens of the whole text without special tokens.

    NULL counts as the empty text, whose token list is empty. Repeated rows are
    encoded each; other columns pass through (``keep`` picks some), and one
    already called token_ids is replaced.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def start() -> Callable[[pa.Array], list]:
        encoding, whole = encodings(ranks.value)
        return lambda texts: [_int_lists([np.array(encode_text(t or "", encoding, whole), dtype=np.int32) for t in texts.to_pylist()])]

    return add_columns(docs, text, "token_ids array<int>", start, keep)


def decode(encoded: DataFrame, rank_path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for.

    Raw bytes, because a token may end inside a character. NULL and empty lists
    give no bytes; an id outside the vocabulary raises KeyError.
    """
    with open(rank_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in (encoded.columns if keep is None else keep) if c.lower() != "decoded"]
    ids = "token_ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = encodings(ranks.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [encoding.decode_bytes(x.values.to_pylist() if x.is_valid else []) for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, "decoded"])

    schema = encoded.select(*kept).schema.add("decoded", "binary")
    return encoded.select(*dict.fromkeys([*kept, ids])).mapInArrow(run, schema)
