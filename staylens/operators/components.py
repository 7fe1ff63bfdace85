"""Connected components of a graph given as a table of links, in a logarithmic number of rounds.

Each round contracts the graph: every node moves to one node of its closed
neighbourhood, the smallest in an order that changes from round to round, and
links inside a merged node disappear.  A constant share of the nodes is
expected to go in each round, whatever the shape of the graph, so a chain of
a million links takes a few dozen rounds and a star takes one.  Neighbourhoods
are only ever aggregated, never collected, so a hub needs no more memory than a leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import Intermediates


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """One row per linked node: node, component (the smallest node that can be reached).

    Links are undirected.  Rows with a null end are ignored; a node linked only
    with itself is its own component.  Node ids may be of any type that Spark can order and hash.
    """
    a, b = F.col(left), F.col(right)
    links = links.where(a.isNotNull() & b.isNotNull()).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    store = Intermediates(links.sparkSession)
    nodes = links = store.put(links.distinct())
    links = links.where("a != b")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        # Plain order first, which settles stars around their smallest node at once; then a new random order each time.
        order = (lambda c: F.lit(0)) if not moves else (lambda c, k=len(moves): F.xxhash64(F.lit(k), c))
        both = links.select(F.col("a").alias("node"), F.col("b").alias("next")).union(
            links.select(F.col("b"), F.col("a")))
        nearest = F.min(F.struct(order(F.col("next")).alias("o"), F.col("next").alias("to")))
        own = F.struct(order(F.col("node")).alias("o"), F.col("node").alias("to"))
        move = store.put(both.groupBy("node").agg(nearest.alias("n")).select(
            "node", F.least(F.col("n"), own)["to"].alias("to")))
        moves.append(move)
        ends = links.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(
            move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        merged = store.put(ends.where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if len(moves) > 1:
            store.drop(links)
        links = merged
    nodes = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if not moves:
        return nodes.select("node", F.col("node").alias("component"))
    # The last round has the fewest nodes, so moves are chained from the end.
    final = moves.pop()
    while moves:
        later = final.select(F.col("node").alias("to"), F.col("to").alias("last"))
        final = store.put(moves.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to")))
    smallest = final.groupBy("to").agg(F.min("node").alias("component"))
    found = final.join(smallest, "to").select("node", "component")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
