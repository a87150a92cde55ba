"""Linking candidates that share a group, without listing all pairs of a group.

A group is any key that similar sets are bound to share: a band of minima, or a
rare token. Sets are arrays of hashed elements, and every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kingside.llm.graph import components
from kingside.llm.rarity import rarest_first
from kingside.llm.tables import release_shuffles, stored

#: 512 bits of a set: each says whether an odd number of elements fall on it.
OUTLINE = "transform(sequence(0, 7), k -> aggregate(filter(values, v -> (v & 7) = k), 0L, (bits, v) -> bits ^ shiftleft(1L, cast(shiftright(v, 3) & 63 as int))))"


def outlines_fit(percent: int) -> Column:
    """Whether two sets can be similar by their sizes ``a_n`` and ``b_n`` and their outlines.

    Every bit that differs stands for an element that only one of them has, so
    no similar pair is turned away.
    """
    a, b, both = F.col("a_outline"), F.col("b_outline"), F.col("a_n") + F.col("b_n")
    differing = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(8)), F.lit(0))
    return differing * (100 + percent) <= both * (100 - percent)


#: Up to so many pairs, the sets that they name are picked out before anything is shuffled; their nodes take a few MB.
FEW_PAIRS = 200_000


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    release_shuffles(pairs.sparkSession)
    if pairs.count() <= FEW_PAIRS:
        named = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        sets = sets.join(F.broadcast(named.distinct()), "node", "semi")
    sides = [sets.select(F.col("node").alias(c), F.col("values").alias(f"{c}_values")) for c in "ab"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in (batch.column("a_values"), batch.column("b_values"))]
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                x, y = (v[o[i] : o[i + 1]] for v, o in values)
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_values", "b_values").mapInArrow(run, pairs.schema)


def likeliest(meetings: DataFrame) -> DataFrame:
    """For each b the a that it shares most groups with: one pair a node, from one row a shared group."""
    return meetings.groupBy("a", "b").count().groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")


def with_leads(postings: DataFrame) -> DataFrame:
    """(group, node, score, lead) of each group of several nodes in ``postings`` (group, node).

    A node scores by the sizes of its groups, and each group is led by its best.
    Where many edited copies go back to one text, the text itself shares more
    with each copy than they do with each other, and so it leads them.
    """
    sizes = postings.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    grouped = stored(postings.join(sizes, "group"), "groups")
    scores = grouped.groupBy("node").agg(F.sum("size").alias("score"))
    scored = grouped.drop("size").join(scores, "node")
    leads = scored.groupBy("group").agg(F.max(F.struct("score", "node")).alias("best")).select("group", F.col("best.node").alias("lead"))
    return stored(scored.join(leads, "group"), "group-members")


def _pairs_by_rarity(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, a_to, b_to, near) of sets in different components that may be similar, among ``apart`` (node, to)."""
    outlines = sets.select("node", F.expr(OUTLINE).alias("outline")).join(apart, "node")
    members = stored(rarest_first(sets, percent).join(outlines, "node"), "rarest-elements")
    release_shuffles(members.sparkSession)
    mixed = members.groupBy("group").agg(F.min("to").alias("least"), F.max("to").alias("most")).where("least <> most").select("group")
    members = members.join(mixed, "group", "semi")
    a, b = (members.select("group", *[F.col(c).alias(f"{s}_{c}") for c in ("node", "n", "place", "to", "outline")]) for s in "ab")
    # The smaller set of a similar pair has the shared element even earlier.
    a = a.where(F.col("a_place") <= F.col("a_n") - F.ceil(F.col("a_n") * 2 * percent / (100 + percent)))
    smaller = F.struct("a_n", "a_node") < F.struct("b_n", "b_node")
    # What both can still share before and after the element they have in common.
    common = F.least("a_place", "b_place") + F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    enough = (common * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent) & (F.col("b_n") * percent <= F.col("a_n") * 100)
    met = a.join(b, "group").where((F.col("a_to") != F.col("b_to")) & smaller & enough & outlines_fit(percent))
    return met.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"), "a_to", "b_to", (F.col("a_n") / F.col("b_n")).alias("near")).distinct()


def _side(df: DataFrame, s: str) -> DataFrame:
    """Columns of one side of a pair: the node under the side's name, the others with it in front."""
    return df.select(*[F.col(c).alias(s if c == "node" else f"{s}_{c}") for c in df.columns])


def _pairs_as_grouped(apart: DataFrame, facts: DataFrame, alike: Column, near: Column, placed: Column | None) -> DataFrame:
    """(a, b, a_to, b_to, near) of what may be similar: whoever is not in its lead's component, with the rest of the group."""
    strays = apart.where("lead_to <> node_to").select("group", "node", F.col("node_to").alias("to"))
    mixed = apart.join(strays.select("group").distinct(), "group", "semi").select("group", "node", F.col("node_to").alias("to"))
    met = (F.col("a_group") == F.col("b_group")) & (F.col("a_to") != F.col("b_to")) & alike
    rest = _side(strays.join(facts, "node"), "a").join(_side(mixed.join(facts, "node"), "b"), met if placed is None else met & placed)
    return rest.select("a", "b", "a_to", "b_to", near.alias("near")).distinct()


def linked_components(
    members: DataFrame, facts: DataFrame, sets: DataFrame, percent: int, alike: Column, near: Column, placed: Column | None = None, by_rarity: bool = False
) -> DataFrame:
    """(node, component) of all nodes with a confirmed link.

    ``members`` comes from ``with_leads``;
    ``facts`` has what is known of each node, and ``sets`` its ``values``.
    ``alike`` says whether two nodes can be similar enough and ``near`` how
    likely they are, from the facts as columns ``a_...`` and ``b_...``;
    ``placed`` may add a condition that includes the group, ``a_group``. With
    ``by_rarity``, groups are shared elements, and what is still apart in them
    is grouped anew by the rarest elements instead of compared as it stands.

    Each node is compared with the likeliest of its groups' leads first, then with
    the best of those left apart. At last, in groups that still hold several
    components, these are compared with each other. So a group of near copies
    takes a pass or two, and no link between components is missed.
    """
    known = {s: _side(facts, s) for s in "ab"}
    stars = likeliest(members.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")))
    labels = components(confirmed(stars.join(known["a"], "a").join(known["b"], "b").where(alike), sets, percent))

    def labelled(df: DataFrame, *nodes: str) -> DataFrame:
        for c in nodes:
            own = labels.select(F.col("node").alias(c), F.col("component").alias(f"{c}_to"))
            df = df.join(own, c, "left").withColumn(f"{c}_to", F.coalesce(f"{c}_to", c))
        return df

    def extended(links: DataFrame) -> DataFrame:
        """The labels after more links: only components that these connect are worked on."""
        merged = components(labelled(links, "a", "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")))
        merged = merged.select(F.col("node").alias("from"), F.col("component").alias("to"))
        # A node without a label so far stands for itself, so it is found among the merged ones only.
        joined = labels.join(merged, F.col("component") == F.col("from"), "full")
        return stored(joined.select(F.coalesce("node", "from").alias("node"), F.coalesce("to", "component").alias("component")), "components")

    # Whoever is not with its lead meets the best of its kind in each group.
    apart = labelled(members, "lead", "node").where("lead_to <> node_to").select("group", "node", "score")
    drawn = apart.groupBy("group").agg(F.max(F.struct("score", "node")).alias("best")).select("group", F.col("best.node").alias("drawn"))
    pairs = labelled(likeliest(apart.join(drawn, "group").select(F.col("drawn").alias("a"), F.col("node").alias("b"))), "a", "b").where("a_to <> b_to")
    labels = extended(confirmed(pairs.select("a", "b").join(known["a"], "a").join(known["b"], "b").where(alike), sets, percent))

    apart = labelled(members, "lead", "node")
    if by_rarity:
        mixed = apart.where("lead_to <> node_to").select("group").distinct()
        rest = _pairs_by_rarity(apart.join(mixed, "group", "semi").select("node", F.col("node_to").alias("to")).distinct(), sets, percent)
    else:
        rest = _pairs_as_grouped(apart, facts.join(sets.select("node", F.expr(OUTLINE).alias("outline")), "node"), outlines_fit(percent) & alike, near, placed)
    rest = stored(rest, "pairs-apart")
    if rest.isEmpty():
        return labels
    # The likeliest pair of two components first: where it links them, the others need no look.
    best = rest.groupBy("a_to", "b_to").agg(F.max_by(F.struct("a", "b"), "near").alias("pair")).select("pair.*")
    labels = extended(confirmed(best, sets, percent))
    last = stored(confirmed(labelled(rest.select("a", "b"), "a", "b").where("a_to <> b_to"), sets, percent), "links")
    return labels if last.isEmpty() else extended(last)
