"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; a component is named by its smallest node.

    Each round points every node to its smallest neighbour or itself, follows the
    pointers to their ends, twice as far at each step, and merges nodes with the end
    they reach. That at least halves the groups, however long their chains are. A node
    with many links is folded within each task first.
    """
    edges = links.where("a <> b").select("a", "b")
    edges = materialize(edges.union(edges.select("b", "a")).distinct())
    names = None
    while not edges.isEmpty():
        point = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")))
        moved = True
        while moved:
            hop = point.select(F.col("a").alias("to"), F.col("to").alias("next"))
            point = materialize(point.join(hop, "to").select("a", F.col("next").alias("to"),
                                                             (F.col("next") != F.col("to")).alias("moved")))
            moved = not point.where("moved").isEmpty()
        if names is None:
            names = point.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            names = names.join(point, names["component"] == point["a"], "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        names = materialize(names)
        ends = point.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = materialize(edges.join(point, "a").join(ends, "b").where("to <> to_b")
                            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return names
