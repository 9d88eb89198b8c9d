"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component).

    ``edges`` holds (a, b), two node ids of one sortable type; direction,
    repeats and loops do not matter, rows with a null are ignored. The
    component is its smallest node. In each step every node merges into its
    smallest neighbour, and the edges are rewritten between what is left, so
    edges and steps shrink quickly and no component is gathered in one task.
    Every step is written to the shared folder: a lost executor costs a
    re-read, and plans stay short.
    """
    edges = _links(edges.select("a", "b"))
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("into")).select("node", "into")
        merged = stage_table(merged, "components")
        steps.append(merged)
        near = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        far = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        edges = _links(edges.join(near, "a").join(far, "b").select(F.col("x").alias("a"), F.col("y").alias("b")))
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("into", "component")
    while steps:
        later = found.withColumnRenamed("node", "into")
        found = steps.pop().join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found


def _links(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, smaller node first, stored."""
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return stage_table(ordered.distinct(), "links")
