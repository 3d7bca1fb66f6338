"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import staged


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One contraction step: hook the neighbours of each node to the smallest of them.

    ``edges`` point from the larger node ``a`` to the smaller ``b``.  With
    ``both_ways`` every node moves its larger neighbours, otherwise its smaller
    ones and itself.
    """
    if both_ways:
        edges = staged(edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    # Staged, so that the join can split the rows of a node with very many neighbours.
    smallest = staged(smallest.select(F.col("a").alias("node"), F.least("a", "least").alias("least")), "least-neighbours")
    joined = edges.join(smallest, edges["a"] == smallest["node"])
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        moved = moved.union(smallest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return staged(moved.distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (its smallest node).

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    Steps that hook larger and smaller neighbours to the smallest one take
    turns until every node points straight at its component.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = staged(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = _towards_smallest(_towards_smallest(edges, both_ways=True), both_ways=False)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
