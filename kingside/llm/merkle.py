"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves, in order of their id within a tree per group; the trees' roots
are in turn the leaves of the top tree. Neighbours are hashed in pairs, level by
level, and a last one without a neighbour is hashed alone.

Proofs are made together instead of one by one (an octopus multiproof). Leaves
stand in partitions of 2^SPAN_BITS neighbours. Each partition works out which
nodes outside it its proofs need, all in all one a level at most, fetches these
once, derives the nodes inside from its own leaves, and expands the single
proofs from both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kingside.llm.tables import stored

#: A partition holds 2^SPAN_BITS leaves.
SPAN_BITS = 12


def digest(*parts: str) -> str:
    """Lower-case SHA-256 of the parts' text, one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """The digest of a row's values: each as its length in UTF-8 bytes, a colon and its text, or - where it is NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def raised(nodes: list[str], levels: int | None = None) -> list[list[str]]:
    """The nodes of each level above neighbouring ``nodes``, these first: ``levels`` more of them, or up to a single node."""
    made = [nodes]
    while len(made[-1]) > 1 if levels is None else len(made) <= levels:
        below = made[-1]
        made.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return made


def missing_nodes(leaves: set[int], size: int) -> list[tuple[int, int]]:
    """(level, place) of all nodes that proofs of ``leaves`` need in a tree of ``size`` leaves and that don't follow from these leaves."""
    missing, level = [], 0
    while size > 1:
        missing += sorted((level, i ^ 1) for i in leaves if i ^ 1 not in leaves and i ^ 1 < size)
        leaves, size, level = {i >> 1 for i in leaves}, (size + 1) >> 1, level + 1
    return missing


def folded(leaf: str, place: int, size: int, siblings: list[str]) -> str:
    """The root that follows from a leaf at ``place`` of ``size`` and its siblings from the bottom up."""
    rest = iter(siblings)
    while size > 1:
        leaf = digest(leaf) if place ^ 1 >= size else digest(next(rest), leaf) if place & 1 else digest(leaf, next(rest))
        place, size = place >> 1, (size + 1) >> 1
    return leaf


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, by ``id`` and then ``leaf``) and ``size`` within each ``tree``.

    Rows are dealt by ranges and counted there, so that a tree may hold most of them.
    """
    schema = "part int, nth long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, tree, last = TaskContext.get().partitionId(), None, -1
        for batch in batches:
            nth = []
            for own in batch.column("tree").to_pylist():
                tree, last = own, last + 1 if own == tree else 0
                nth.append(last)
            added = [pa.array([part] * len(nth), pa.int32()), pa.array(nth, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "part", "nth"])

    order = ["tree", "id", "leaf"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in leaves.schema)}, {schema}"), "placed-leaves")
    counts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    # A row for each tree in each part, in place of all leaves.
    offsets = counts.select(F.col("tree").alias("its"), F.col("part").alias("in"), before.alias("before"), F.sum("n").over(whole).alias("size"))
    joined = placed.join(offsets, F.col("tree").eqNullSafe(F.col("its")) & (F.col("part") == F.col("in")))
    return joined.withColumn("place", F.col("before") + F.col("nth")).drop("its", "in", "before", "part", "nth")


def _spans(nodes: DataFrame) -> DataFrame:
    """(tree, span, size, level, root, missing) of each partition of ``nodes`` (tree, place, size, leaf): its top node, and what its proofs need."""
    schema = "tree string, span long, size long, level int, root string, missing array<struct<level:int,place:long>>"

    def run(key: tuple, group: pa.Table) -> pa.Table:
        (tree, span), size = (k.as_py() for k in key), group["size"][0].as_py()
        group = group.sort_by("place")
        levels = raised(group["leaf"].to_pylist(), SPAN_BITS if size > 1 << SPAN_BITS else None)
        missing = [{"level": a, "place": b} for a, b in missing_nodes(set(group["place"].to_pylist()), size)]
        row = {"tree": [tree], "span": [span], "size": [size], "level": [len(levels) - 1], "root": [levels[-1][0]], "missing": [missing]}
        return pa.table(row, schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    own = nodes.select("tree", F.shiftright("place", SPAN_BITS).alias("span"), "place", "size", "leaf")
    return stored(own.groupBy("tree", "span").applyInArrow(run, schema), "merkle-spans")


def _upper_nodes(spans: DataFrame) -> DataFrame:
    """(tree, level, place, hash) of all nodes from the partitions' top nodes up, from ``spans``."""
    nodes = spans.select("tree", "level", F.col("span").alias("place"), F.col("root").alias("hash"))
    found, size = [nodes], F.ceil(F.col("size") / (1 << SPAN_BITS))
    below = spans.where(size > 1).select("tree", "level", F.col("span").alias("place"), F.col("root").alias("hash"), size.alias("n"))
    while not below.isEmpty():
        pairs = below.groupBy("tree", "level", F.shiftright("place", 1).alias("place"), "n").agg(F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("both"))
        above = pairs.select("tree", (F.col("level") + 1).alias("level"), "place", F.sha2(F.array_join("both.hash", ""), 256).alias("hash"), F.ceil(F.col("n") / 2).alias("n"))
        above = stored(above, "merkle-nodes")
        found.append(above.drop("n"))
        below = above.where("n > 1")
    made = found[0]
    for more in found[1:]:
        made = made.unionByName(more)
    return made


def _fetched(spans: DataFrame, nodes: DataFrame) -> DataFrame:
    """``spans`` with ``outside``, the missing nodes' hashes from the bottom up.

    High nodes are asked for by very many partitions. They are copied to every
    2^SPAN_BITS of these, so that no key has more askers than that.
    """
    asked = spans.select("tree", "span", F.shiftright("span", SPAN_BITS).alias("slice"), F.explode("missing").alias("node")).select("tree", "span", "slice", "node.*")
    up = F.col("level") - SPAN_BITS
    # The partitions below a node's neighbour ask for it.
    first = F.expr(f"shiftright(shiftleft(place ^ 1, level - {SPAN_BITS}), {SPAN_BITS})")
    last = F.expr(f"shiftright(shiftleft((place ^ 1) + 1, level - {SPAN_BITS}) - 1, {SPAN_BITS})")
    offered = nodes.where(up >= 0).withColumn("slice", F.explode(F.sequence(first, last)))
    answers = asked.join(offered, ["tree", "level", "place", "slice"]).groupBy("tree", "span").agg(F.array_sort(F.collect_list(F.struct("level", "hash"))).alias("found"))
    return spans.join(answers, ["tree", "span"], "left").withColumn("outside", F.coalesce("found.hash", F.array().cast("array<string>"))).drop("found")


def _with_outside(leaves: DataFrame) -> DataFrame:
    """(tree, span, outside, root) of each partition of numbered ``leaves``: what it fetched, and its tree's root."""
    spans = _spans(leaves)
    nodes = _upper_nodes(spans)
    top = nodes.groupBy("tree").agg(F.max_by("hash", "level").alias("root"))
    return stored(_fetched(spans, nodes).select("tree", "span", "outside").join(top, "tree"), "merkle-fetched")


def _proofs(leaves: DataFrame, fetched: DataFrame, schema: str, expand: Callable[[dict, list[str], dict], dict]) -> DataFrame:
    """Expand the proofs of every partition; ``expand`` makes a row from a leaf's row, its siblings and its partition's row."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        shared, rows = found.to_pylist()[0], own.sort_by("place").to_pylist()
        inside = raised([r["leaf"] for r in rows])
        made = []
        for i, row in enumerate(rows):
            siblings = [level[(i >> k) ^ 1] for k, level in enumerate(inside) if (i >> k) ^ 1 < len(level)]
            made.append(expand(row, siblings + shared["outside"], shared))
        return pa.Table.from_pylist(made, schema=arrow)

    spans = leaves.withColumn("span", F.shiftright("place", SPAN_BITS))
    return spans.groupBy("tree", "span").cogroup(fetched.groupBy("tree", "span")).applyInArrow(run, schema)


def manifest(rows: DataFrame, tree: Column, key: Column, values: list[Column], presented: list[Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) for each of ``rows``.

    A row's leaf is the hash of its ``values``. Leaves stand in one tree for each
    value of ``tree``, in order of ``key``; the trees follow each other by the
    UTF-8 bytes of their names. NULL names and keys are values of their own and come
    first. ``subroot`` is the root of a row's tree, ``root`` that of all.

    ``proof_sha256`` digests the siblings on the way from the leaf to the root.
    ``folded_root`` follows from these and the row as ``presented`` (the same
    values, perhaps changed since), and ``verified`` says whether it is the root.
    Rows that share a key have a leaf each, in order of their hashes.
    """
    leaf = leaf_hash(*values)
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), key.alias("id"), leaf.alias("leaf"), (leaf_hash(*presented) if presented else leaf).alias("presented"))
    placed = stored(numbered(leaves), "numbered-leaves")
    fetched = _with_outside(placed).withColumnRenamed("root", "subroot")

    subroots = fetched.groupBy("tree").agg(F.first("subroot").alias("leaf")).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf")
    tops = stored(numbered(subroots), "numbered-subroots")
    top_schema = "tree string, top_place long, top_size long, above array<string>, root string"

    def of_tree(row: dict, siblings: list[str], shared: dict) -> dict:
        return {"tree": row["id"], "top_place": row["place"], "top_size": row["size"], "above": siblings, "root": shared["root"]}

    # Partitions, not leaves, learn the way from their tree's root to the common one.
    known = fetched.join(stored(_proofs(tops, _with_outside(tops), top_schema, of_tree), "merkle-tops"), "tree")

    def of_leaf(row: dict, siblings: list[str], shared: dict) -> dict:
        subroot = folded(row["presented"], row["place"], row["size"], siblings)
        found = folded(subroot, shared["top_place"], shared["top_size"], shared["above"])
        made = {"id": row["id"], "leaf": row["leaf"], "proof_sha256": digest(*siblings, *shared["above"]), "folded_root": found, "verified": found == shared["root"]}
        return made | {c: shared[c] for c in ("subroot", "root")}

    schema = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _proofs(placed, known, schema, of_leaf)
