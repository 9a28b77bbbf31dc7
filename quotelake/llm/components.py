"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import cut_lineage


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the ends ``a`` and ``b`` of edges by their ``component`` where ``labels`` has one."""
    for end in ("a", "b"):
        names = labels.select(F.col("node").alias(end), F.col("component").alias("name"))
        edges = edges.join(names, end, "left").withColumn(end, F.coalesce("name", end)).drop("name")
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node with an edge; columns ``a`` and ``b`` hold 64-bit ids.

    Each round maps every node to its smallest neighbour and contracts the
    graph by that map, which at least halves it, until no edge is left. Only
    tables in the shared work folder carry state from round to round.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        steps.append(cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
                                 .withColumn("component", F.least("node", "component")), "parents"))
        edges = cut_lineage(relabel(edges, steps[-1]).where("a <> b").distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return cut_lineage(compose(steps), "components")


def compose(steps: list[DataFrame]) -> DataFrame:
    """Follow successive label tables, each over the labels of the one before."""
    labels = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = labels.join(further, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return labels
