"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node of the edges ``a, b`` (bigint).

    Each round maps a node to its smallest neighbour and keeps the edges
    between different images.  Nodes should carry random ids (hashes): then
    about half of them vanish per round.  Loops and repeated edges are harmless;
    ``root`` is some node of the component, the same for all of its nodes.
    """
    edges = stored(edges.select("a", "b").where("a is not null and b is not null").distinct(), "edges")
    steps = []
    while True:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ends.groupBy("a").agg(F.min("b").alias("b"))
                      .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            break

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("end"))
        return earlier.join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root"))

    return stored(reduce(follow, reversed(steps)), "components")
