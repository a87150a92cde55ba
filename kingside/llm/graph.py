"""Connected components of an undirected graph, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kingside.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); nodes of one component share a label.

    In each round every node takes the least label among itself and its
    neighbours, and the edges between different labels go on to the next round.
    Labels should be random (hashes), so that long chains shrink by a constant
    factor a round. The counts per node are combined before the shuffle, so a
    node with very many edges is no heavier than others.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "from"), "labels")
        if labels is None:
            labels = least.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(least, F.col("component") == F.col("from"), "left")
            labels = stored(moved.select("node", F.coalesce("to", "component").alias("component")), "components")
        a, b = (least.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
