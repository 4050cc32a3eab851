"""Connected components, and components of candidates that share keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (columns ``a``, ``b``).

    Returns ``node`` and ``component`` for all nodes that have an edge to
    another node. Every round links each node's neighbours to the smallest of
    them, first the larger and then the smaller neighbours, until each
    component is a star around its smallest node. Only minima are gathered per
    node, so a node with very many edges needs no large group; each round's
    edges are a written table.
    """
    stars = saved(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "edges",
    )
    while _unfinished(stars):
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct()
        )
        lows = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(lows, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high <> low")
            .distinct()
        )
        stars = saved(small, "edges")
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(stars.select("low", "low").distinct())


def _unfinished(stars: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or both a smaller and a larger one."""
    ends = stars.select("high", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("low", F.lit(0), F.lit(1))
    )
    sides = ends.groupBy("high").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not sides.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def candidate_components(
    postings: DataFrame, verify: Callable[[DataFrame], DataFrame], percent: int, hub_rounds: int = 3
) -> DataFrame:
    """Components of sets linked by a Jaccard similarity of ``percent`` or more.

    ``postings`` has ``key``, ``node``, ``size`` (of the node's set) and
    ``common`` (the most elements that it can share with a set it meets under
    this key). Two nodes are candidates if they share a key whose bounds allow a
    link. ``verify`` takes distinct pairs ``a``,
    ``b`` and returns the linked ones. Returns ``node`` and ``component`` for
    all linked nodes.

    Comparing all candidates would take the square of a key's nodes. Instead,
    each round compares one node per key, its hub, with the key's others. A
    group of near copies is then one component after the first round. Keys
    whose remaining nodes are all in one component are done, as no further
    link could change the result. After ``hub_rounds`` rounds, all pairs of
    different components that still share a key are compared, so that no link
    between components is missed. Pairs whose sizes rule out a link are never
    formed: nodes of a key are first grouped by size and component, and groups are
    compared.
    """
    spark = postings.sparkSession
    sizes = ["size", "common"]
    live = _undecided(postings.select("key", "node", *sizes, F.col("node").alias("component")), percent)
    id_type = live.schema["node"].dataType.simpleString()
    parts = spark.createDataFrame([], f"node {id_type}, component {id_type}")
    # The overlap is at most what both sets share with others.
    possible = F.expr(f"(100 + {percent}) * least(common, hub_common) >= {percent} * (size + hub_size)")
    for turn in range(hub_rounds + 1):
        if live.isEmpty():
            break
        last = turn == hub_rounds
        if last:
            kinds = live.select("key", *sizes, "component").distinct()
            near = kinds.join(_as_hub(kinds), "key").where(possible & F.expr("component < hub_component"))
            met = live.join(near, ["key", *sizes, "component"]).join(
                _as_hub(live), ["key", "hub_size", "hub_common", "hub_component"]
            )
        else:
            # The hub is the node with the fewest elements of its own.
            least = F.min(F.struct(F.expr("size - common").alias("own"), "node", *sizes, "component")).alias("h")
            hubs = _as_hub(live.groupBy("key").agg(least).select("key", "h.node", *[f"h.{c}" for c in sizes], "h.component"))
            met = live.join(hubs, "key").where(possible & F.expr("component <> hub_component"))
        pairs = met.select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b")).distinct()
        found = saved(verify(pairs).select("a", "b"), "links")
        parts = connected_components(found.union(parts.select("node", "component")))
        if last:
            break
        rest = saved(
            live.drop("component").join(hubs.select("key", "hub_node"), "key").where("node <> hub_node").drop("hub_node")
            .join(parts, "node", "left")
            .select("key", "node", *sizes, F.coalesce("component", "node").alias("component")),
            "postings",
        )
        live = _undecided(rest, percent)
    return parts


def _undecided(postings: DataFrame, percent: int) -> DataFrame:
    """Postings of the keys under which nodes of different components may still be linked.

    A node whose ``common`` is too low for a link even with the key's smallest set
    cannot be linked under this key. Such nodes go first: in a large family of
    edited copies they are most of those outside the family's component, and each
    would meet all others.
    """
    smallest = postings.groupBy("key").agg(F.min("size").alias("smallest"))
    able = postings.join(smallest, "key").where(f"{100 + percent} * common >= {percent} * (size + smallest)").drop("smallest")
    several = able.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return saved(able.join(several.select("key"), "key", "left_semi"), "postings")


def _as_hub(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnsRenamed({c: f"hub_{c}" for c in nodes.columns if c != "key"})
