"""Connected components, and the beneficiary groups built on them.

Components are found by alternating two steps over the edge list.  In the
large step every node points its larger neighbours at the smallest node of
its neighbourhood; in the small step it does so with itself and its smaller
neighbours.  Both keep what is connected connected and shorten paths quickly,
whatever the order of the nodes along them, until every component is a star
around its smallest node (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014).  A step is one aggregation with map-side combining and one
join on the node, which adaptive execution splits when a node has very many
neighbours.  Each round's edges are written to shared storage, so neither the
plan nor the cost of a lost executor grows with the number of rounds.

Two fiscal codes belong together when grants carrying them share a CUP.
Emitting every pair of codes inside a CUP would grow with the square of the
largest CUP, so the graph is kept bipartite (code -- CUP).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.session import drop_stage, stage

CF = "CODICE_FISCALE_BENEFICIARIO"


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: for every node on an edge ``(a, b)``, the smallest node it reaches.

    Nodes may be of any ordered type.  Loops, repeated and reversed edges and
    edges with a null end are allowed; the last link nothing.  The result is
    read from shared storage.
    """
    spark = edges.sparkSession
    a, b = F.col("a"), F.col("b")
    linked = edges.select("a", "b").where(a.isNotNull() & b.isNotNull())
    current, location = stage(linked.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = _fingerprint(current)
    while True:
        following, following_location = stage(_small_step(_large_step(current)))
        drop_stage(spark, current, location)
        current, location = following, following_location
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    # Every remaining edge leads to its component's smallest node, which also has a loop.
    return current.select(a.alias("node"), b.alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of (distinct) edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _large_step(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it; loops stay."""
    proper = edges.where("a != b")
    both = proper.union(proper.select(F.col("b"), F.col("a")))
    smallest = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
    moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return moved.union(edges.where("a = b"))


def _small_step(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them; that one gets a loop."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("_low"))
    neighbours = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return neighbours.union(smallest.select("a", F.col("_low").alias("b"))).distinct()


def code_project_edges(aiuti: DataFrame) -> DataFrame:
    return (
        aiuti.where(F.col(CF).isNotNull() & F.col("CUP").isNotNull() & (F.col("CUP") != ""))
        .select(F.col(CF).alias("node"), F.col("CUP").alias("hub"))
        .distinct()
    )


def linking_edges(edges: DataFrame) -> DataFrame:
    """Edges of hubs that hold at least two nodes; a hub with one node links nothing."""
    shared = edges.groupBy("hub").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") >= 2)
    return edges.join(shared.select("hub"), "hub", "left_semi")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable through shared hubs (``edges``: node, hub)."""
    # Codes sort before every hub, so a component's smallest member is a code.
    tagged = edges.select(
        F.concat(F.lit("0"), "node").alias("a"), F.concat(F.lit("1"), "hub").alias("b")
    )
    found = connected_components(tagged).where(F.col("node").startswith("0"))
    return found.select(F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("label"))


def beneficiary_groups(aiuti: DataFrame) -> DataFrame:
    """Each fiscal code with the smallest code of its component and the component's size.

    Components are sought only over CUPs shared by two or more codes; every
    other code is a group of its own, so the rounds touch only the part of
    the graph that can change.
    """
    nodes = aiuti.where(F.col(CF).isNotNull()).select(F.col(CF).alias("node")).distinct()
    linked = smallest_reachable(linking_edges(code_project_edges(aiuti)))
    labels = nodes.join(linked, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(CF), F.col("label").alias("group_code"), "group_size"
    )
