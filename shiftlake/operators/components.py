"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.joins import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of (a, b) edges.

    Each round every node moves to the neighbour that comes first in a hashed order, and edges
    follow their ends; the rounds grow with the logarithm of a component's size, whatever its
    shape. Each round is written, so lost executors cost one round at most. No edges, no rows.
    """
    graph = materialize(edges.where("a <> b").select("a", "b").distinct())
    moved = materialize(graph.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("at")))
    while not graph.isEmpty():
        both = graph.unionAll(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def turn(node):
            return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))

        steps = materialize(
            both.groupBy("a").agg(F.min(turn("b")).alias("best")).select("a", F.least("best", turn("a"))["node"].alias("to"))
        )
        moved = materialize(
            moved.join(steps.withColumnRenamed("a", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        )
        followed = graph.join(steps, "a").select(F.col("to").alias("from"), "b").join(steps.select(F.col("a").alias("b"), "to"), "b")
        graph = materialize(followed.select(F.col("from").alias("a"), F.col("to").alias("b")).where("a <> b").distinct())
    smallest = materialize(moved.groupBy("at").agg(F.min("node").alias("component")))
    return materialize(moved.join(smallest, "at").select("node", "component"))
