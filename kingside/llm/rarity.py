"""Which elements of each set a similar set must share one of, by how many sets hold them.

Elements are counted in arrays: tasks deal them over buckets of bounded size, so
no row is made of an element that only one set holds. Very frequent elements
are told apart beforehand; they stay where they are, and no bucket gets too full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements share a bucket in such numbers, about. A task needs some 150 bytes for each, and an executor runs several tasks.
BUCKET_ELEMENTS = 1 << 19
#: An element is frequent when it takes up more than one in FREQUENT_SHARE places of what some task reads, and LEAST_FREQUENT at least.
FREQUENT_SHARE = 1 << 14
LEAST_FREQUENT = 64
#: Frequent elements are looked up in a table of fixed size. Others that fall on their places pass for frequent, too.
TABLE_BITS = 20
_POSTINGS = "group long, node long, n int, place int"


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _first(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's n elements, in any order common to all sets, a similar set must share one of."""
    return n - (percent * n + 99) // 100 + 1


def _postings(*columns: np.ndarray) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["group", "node", "n", "place"])


def _sets(batch: pa.RecordBatch, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """(nodes, sizes, elements, set of each element, how frequent it is or 0) of a batch of sets."""
    values = batch.column("values")
    elements, sizes = values.flatten().to_numpy(), np.diff(values.offsets.to_numpy()).astype(np.int64)
    return batch.column("node").to_numpy(), sizes, elements, np.repeat(np.arange(len(sizes)), sizes), frequent[_slots(elements)]


def _within(groups: np.ndarray) -> np.ndarray:
    """The place from 0 of each entry among its equals; equal ones stand together."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))


def frequent_elements(sets: DataFrame) -> tuple[np.ndarray, int]:
    """A table with the counts of frequent elements, about, and 0 elsewhere; and the number of all elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(_slots(batch.column("values").flatten().to_numpy()), minlength=len(counts))
        total = int(counts.sum())
        often = np.flatnonzero(counts >= max(least, total // share))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(often, -1), pa.int32()), pa.array(np.append(counts[often], total))], names=["slot", "n"])

    least, share = LEAST_FREQUENT, FREQUENT_SHARE
    counted = sets.select("values").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = counted[counted["slot"] >= 0]
    table = np.zeros(1 << TABLE_BITS, dtype=np.int64)
    table[found["slot"]] = found["n"]
    return table, int(counted["n"][counted["slot"] < 0].sum())


def rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """(group, node, n, place) for the elements that a set with ``percent`` of the union in common must share one of.

    ``sets`` has ``node`` and its distinct ``values``, 64-bit hashes; a set may
    come twice. Elements are ordered by how many sets hold them, and ``place``
    counts from 0. Those that a single set holds come first and give no row, so
    a set whose own elements fill all these places has none.
    """
    table, total = frequent_elements(sets)
    shared, buckets = sets.sparkSession.sparkContext.broadcast(table), total // BUCKET_ELEMENTS + 1

    def dealt(by: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        bucket = (by.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
        made = [pa.array([x.tobytes() for x in np.split(c[order], cuts)], pa.binary()) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *made], names=["bucket", "elements", "nodes", "sizes", "counts"][: len(made) + 1])

    def gathered(bucket: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(bucket[c].to_pylist()), dtype=np.int64) for c in bucket.column_names[1:]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, n, elements, owner, often = _sets(batch, shared.value)
            rare = np.flatnonzero(often == 0)
            sizes = n << 32 | np.bincount(owner[rare], minlength=len(n))
            yield dealt(elements[rare], elements[rare], nodes[owner[rare]], sizes[owner[rare]])

    def count(bucket: pa.Table) -> pa.Table:
        elements, nodes, sizes = gathered(bucket)
        order = np.lexsort((nodes, elements))
        elements, nodes, sizes = elements[order], nodes[order], sizes[order]
        new = np.append(True, (elements[1:] != elements[:-1]) | (nodes[1:] != nodes[:-1]))[: len(elements)]
        elements, nodes, sizes = elements[new], nodes[new], sizes[new]
        starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1])[: len(elements)])
        held = np.diff(starts, append=len(elements))
        counts = np.repeat(held, held)
        # Entries of one set stand together, which packs them well.
        several = np.flatnonzero(counts > 1)
        several = several[np.argsort(nodes[several], kind="stable")]
        return pa.Table.from_batches([dealt(nodes[several], elements[several], nodes[several], sizes[several], counts[several])])

    def choose(bucket: pa.Table) -> pa.Table:
        elements, nodes, sizes, counts = gathered(bucket)
        order = np.lexsort((elements, counts, nodes))
        elements, nodes, n, rare = elements[order], nodes[order], sizes[order] >> 32, sizes[order] & 0xFFFFFFFF
        at = _within(nodes)
        held = np.diff(np.flatnonzero(at == 0), append=len(at))
        place = rare - np.repeat(held, held) + at
        keep = place < _first(n, percent)
        return pa.Table.from_batches([_postings(elements[keep], nodes[keep], n[keep], place[keep])])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only where a set has too few others, its frequent elements count as well."""
        for batch in batches:
            nodes, n, elements, owner, often = _sets(batch, shared.value)
            rare = np.bincount(owner[often == 0], minlength=len(n))
            reached = np.flatnonzero((often > 0) & (_first(n, percent) > rare)[owner])
            reached = reached[np.lexsort((elements[reached], often[reached], owner[reached]))]
            owner = owner[reached]
            place = rare[owner] + _within(owner)
            keep = place < _first(n, percent)[owner]
            yield _postings(elements[reached][keep], nodes[owner][keep], n[owner][keep], place[keep])

    packed = "bucket int, elements binary, nodes binary, sizes binary"
    sets = sets.select("node", "values")
    counted = sets.mapInArrow(deal, packed).groupBy("bucket").applyInArrow(count, f"{packed}, counts binary")
    return counted.groupBy("bucket").applyInArrow(choose, _POSTINGS).unionByName(sets.mapInArrow(frequent, _POSTINGS))
