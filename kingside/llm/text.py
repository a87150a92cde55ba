"""Shared helpers for operators that work on whole texts inside Spark tasks.

Words are cut from UTF-8 bytes with C-speed translate and split calls. Only
ASCII bytes separate words, so multi-byte characters are never broken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Maps A-Z to a-z and every other ASCII character but 0-9 and a-z to a space.
ALPHANUMERIC = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256)
)

#: Rows are handed on in parts of about this many bytes, so very long texts don't pile up.
PART_BYTES = 8 << 20


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of anything but ASCII white space."""
    return text.lower().split()


#: Weights of the bytes in a word, by their place; they come again after 64 bytes.
_PLACES = np.power(np.uint64(0x9E3779B97F4A7C15), np.arange(1, 65, dtype=np.uint64))


def hashed_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit hash, first byte, length) of each word in an array of bytes, where all bytes up to a space separate words.

    Takes about 50 times the text's size in memory.
    """
    letters = np.flatnonzero(text > 32)
    if not len(letters):
        return np.empty(0, np.uint64), letters, letters
    first = np.flatnonzero(np.append(True, np.diff(letters) > 1))
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.add.reduceat(text[letters] * _PLACES[place & 63], first) + lengths.astype(np.uint64)
    # The low bits of the sums depend on few bits of the text, so they are mixed with the others.
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (sums ^ (sums >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15), letters[first], lengths


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string, None for NULL."""
    return column.cast(pa.binary()).to_pylist()


def _offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of each text in the column's values, one more than there are texts."""
    column = column.cast(pa.binary())
    return np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]


def parts(batch: pa.RecordBatch, column: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most`` bytes of ``column`` or a single row."""
    sizes = np.diff(_offsets(batch.column(column)))
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > most:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if len(sizes) > first:
        yield batch.slice(first)
    # Workers live on after their task, and would keep what Arrow once needed.
    pa.default_memory_pool().release_unused()


def add_columns(
    docs: DataFrame,
    text: str,
    added: str,
    start: Callable[[], Callable[[pa.Array], list]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed from the ``text`` column, a bounded part of rows at a time.

    ``start`` runs once per task and returns a function from an Arrow array of
    texts to one list or Arrow array per added column (``added`` names and types
    them). ``keep`` names the columns passed through (all when None); a kept
    column whose name an added one repeats gives way to it, except the text.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = "__text__"
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        apply = start()
        for batch in batches:
            for part in parts(batch, source):
                made = apply(part.column(source))
                columns = [part.column(c) for c in kept] + [
                    x if isinstance(x, pa.Array) else pa.array(x, type=arrow.field(f.name).type) for x, f in zip(made, new.fields)
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], names=arrow.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(source)).mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled texts (columns text, label) to train on, in a repeatable random order.

    ``labels`` has ``doc_id`` and the label column (0 or 1) and holds only rows
    that may be learned from. NULL labels and texts are left out; of a repeated
    doc_id one row is taken, with its largest label.
    """
    order = F.xxhash64("doc_id", F.lit("training rows"))
    chosen = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(order, "doc_id").limit(rows)
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    once = found.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return once.withColumn("place", order).toPandas().sort_values(["place", "doc_id"])[["text", "label"]].reset_index(drop=True)
