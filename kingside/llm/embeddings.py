"""Near-duplicate vectors by small-world graphs, one per shard, with every link confirmed in double precision.

1. Equal vectors are one node, however many copies there are.
2. The nodes of a label are dealt over shards of bounded size, and each shard
   gets a hierarchical navigable small-world graph. An audit with planted near
   copies widens its search beam until it finds them.
3. Every shard is searched for the vectors of its own and of all earlier shards
   of the label. What a search finds is extended to all that is linked with it,
   and these few are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kingside.llm import hnsw
from kingside.llm.graph import components
from kingside.llm.tables import stored, with_facts

#: Vectors of a shard, about. A graph of so many takes half a minute to build; larger shards mean fewer searches a vector.
SHARD_ROWS = 1 << 16
#: What single precision may take away from a similarity.
_SLACK = 1e-4
#: Vectors compared with each other at a time.
_BLOCK = 2048

_SHARD = "label string, width int, shard int, shards int, beam int, nodes array<long>, copies array<long>, vectors binary, layers array<binary>"
_LINKS = "node long, links long, other long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of ``n`` nodes is connected with by the links (a, b)."""
    labels = np.arange(n)
    while True:
        least = np.minimum(labels[a], labels[b])
        before = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, before[side], least)
        labels = labels[labels]
        if np.array_equal(labels, before):
            return labels


def links_within(graph: hnsw.Graph, vectors: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(how many other vectors each node is linked with, the first node of its component), for the nodes of one graph."""
    found, _ = graph.search(graph.vectors)
    near = np.concatenate([found, graph.layers[0]], axis=1)
    labels = connected(len(vectors), *_confirmed(vectors, vectors, near, least))
    links = np.zeros(len(vectors), dtype=np.int64)
    order = np.argsort(labels, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(members) > 1:
            links[members] = _counts(vectors[members], vectors[members], copies[members], least)[0] - copies[members]
    return links, labels


def links_between(
    graph: hnsw.Graph, vectors: np.ndarray, copies: np.ndarray, queries: np.ndarray, query_copies: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(links of each node of the graph, links of each query, and pairs (query, node) that connect what is linked)."""
    labels = connected(len(vectors), *_confirmed(vectors, vectors, graph.layers[0], least))
    query, node = _confirmed(queries, vectors, graph.search(queries.astype(np.float32))[0], least)
    # One pair for each query and group of linked nodes; the group is then compared as a whole.
    _, first = np.unique(query.astype(np.int64) * len(vectors) + labels[node], return_index=True)
    query, node = query[first], node[first]
    links, query_links = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(queries), dtype=np.int64)
    order = np.argsort(labels, kind="stable")
    ordered = labels[order]
    by_group = np.argsort(labels[node], kind="stable")
    for at in np.split(by_group, np.flatnonzero(np.diff(labels[node][by_group])) + 1) if len(node) else []:
        group = labels[node[at[0]]]
        members = order[np.searchsorted(ordered, group) : np.searchsorted(ordered, group, "right")]
        of_queries, of_members = _counts(queries[query[at]], vectors[members], copies[members], least, query_copies[query[at]])
        query_links[query[at]] += of_queries
        links[members] += of_members
    return links, query_links, query, node


def _confirmed(queries: np.ndarray, vectors: np.ndarray, near: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (row of ``near``, node in that row) whose cosine is ``least`` or more."""
    rows, nodes = [], []
    for first in range(0, len(near), _BLOCK):
        row, column = np.nonzero(near[first : first + _BLOCK] >= 0)
        row, node = row + first, near[row + first, column]
        linked = np.einsum("ij,ij->i", queries[row], vectors[node]) >= least
        rows.append(row[linked])
        nodes.append(node[linked])
    return np.concatenate(rows), np.concatenate(nodes)


def _counts(x: np.ndarray, y: np.ndarray, y_copies: np.ndarray, least: float, x_copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors of y each of x is linked with, copies included, and (given ``x_copies``) the other way round."""
    of_x, of_y = np.zeros(len(x), dtype=np.int64), np.zeros(len(y), dtype=np.int64)
    for i in range(0, len(x), _BLOCK):
        for j in range(0, len(y), _BLOCK):
            linked = x[i : i + _BLOCK] @ y[j : j + _BLOCK].T >= least
            of_x[i : i + _BLOCK] += linked @ y_copies[j : j + _BLOCK]
            if x_copies is not None:
                of_y[j : j + _BLOCK] += x_copies[i : i + _BLOCK] @ linked
    return of_x, of_y


def _opened(shard: dict) -> tuple[hnsw.Graph, np.ndarray]:
    """A shard's graph, and its unit vectors in double precision."""
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["width"])
    layers = [np.frombuffer(x, dtype=np.int32).reshape(-1, hnsw.WIDTH) for x in shard["layers"]]
    return hnsw.Graph(vectors.astype(np.float32), layers, shard["beam"]), vectors


def graphs(nodes: DataFrame, least: float, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row a shard with its graph, from ``nodes`` (label, width, node, copies, embedding)."""
    arrow = to_arrow_schema(StructType.fromDDL(_SHARD))
    # Fewer labels than nodes / shard_rows need more than one shard.
    several = nodes.groupBy("label", "width").count().where(F.col("count") > shard_rows)
    several = several.select("label", "width", F.ceil(F.col("count") / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(F.broadcast(several), ["label", "width"], "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node").combine_chunks()
        # A random order that doesn't depend on how the rows arrived.
        shard = shard.take(pa.array(np.random.default_rng(1).permutation(len(shard))))
        width = shard["width"][0].as_py()
        vectors = _unit(shard["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, width))
        graph = hnsw.build(vectors.astype(np.float32), least)
        first = {c: [shard[c][0].as_py()] for c in ("label", "width", "shard", "shards")}
        made = {"beam": [graph.beam], "nodes": [shard["node"].to_numpy()], "copies": [shard["copies"].to_numpy()]}
        return pa.table(first | made | {"vectors": [vectors.tobytes()], "layers": [[x.tobytes() for x in graph.layers]]}, schema=arrow)

    return stored(dealt.groupBy("label", "width", "shard").applyInArrow(build, _SHARD), "vector-graphs", rows_a_file=1)


def near_duplicates(vectors: DataFrame, least: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, label, embedding).

    Two vectors of one label are linked when their cosine is ``least`` or more.
    ``n_links`` counts the other rows that a vector is linked with, copies of it
    included; ``component_id`` is the smallest vec_id reachable over links, and a
    vector is kept when that is its own. Vectors link with nothing when they or
    their label or vec_id are NULL, when they are empty or all zero, or when a
    component is NULL or not finite; vectors of different lengths don't link.
    Other columns are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound, F.lit(False))
    key = F.concat_ws(" ", F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label", F.lit(1)))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").withColumn("key", F.when(usable, key))
    nodes = rows.where("key is not null").groupBy("label", "key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    nodes = stored(nodes.withColumn("width", F.size("embedding")), "distinct-vectors")
    shards = graphs(nodes, least, shard_rows)

    def links(_: tuple, index: pa.Table, queries: pa.Table) -> pa.Table:
        shard = index.to_pylist()[0]
        graph, own = _opened(shard)
        ids, copies = np.array(shard["nodes"]), np.array(shard["copies"])
        if not len(queries):
            counts, first = links_within(graph, own, copies, least)
            at = np.flatnonzero(counts)
            columns = [ids[at], counts[at], ids[first[at]]]
        else:
            other = queries.to_pylist()[0]
            their_ids, their_copies = np.array(other["nodes"]), np.array(other["copies"])
            counts, their_counts, query, node = links_between(graph, own, copies, _opened(other)[1], their_copies, least)
            at, there = np.flatnonzero(counts), np.flatnonzero(their_counts)
            # Counts and connections go in rows of their own.
            nothing = np.zeros(len(query), dtype=np.int64)
            columns = [np.concatenate(c) for c in ((ids[at], their_ids[there], their_ids[query]), (counts[at], their_counts[there], nothing), (ids[at], their_ids[there], ids[node]))]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["node", "links", "other"])

    place = ["label", "width", "index", "queries"]
    index = shards.select("*", F.col("shard").alias("index"), F.explode(F.sequence(F.lit(0), "shard")).alias("queries"))
    asking = shards.where("shard < shards - 1").select("*", F.explode(F.sequence(F.col("shard") + 1, F.col("shards") - 1)).alias("index"), F.col("shard").alias("queries"))
    found = stored(index.groupBy(*place).cogroup(asking.groupBy(*place)).applyInArrow(links, _LINKS), "vector-links")

    labels = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = nodes.select("key", "node", "copies").join(counts, "node", "left").join(labels, "node", "left")
    facts = facts.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = with_facts(stored(rows.select("vec_id", "key"), "vector-keys"), facts, "key")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
