"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of one type).

    ``root`` names the node's component: one of its nodes, not always the
    smallest. Each round gives every node its smallest neighbour, follows that
    pointer once more and contracts the edges, until none is left; edges at
    least halve from round to round on all but path-like graphs. Minima are
    combined before the shuffle, so a node with very many edges is no hot spot.
    Edges with a null end are ignored; an edge from a node to itself lists the node.
    """
    u, v = edges.columns
    edges = edges.select(F.col(u).alias("u"), F.col(v).alias("v")).dropna()
    roots = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = cut_lineage(both.groupBy("u").agg(F.min(F.least("u", "v")).alias("low")))
        near = low.select(F.col("u").alias("low"), F.col("low").alias("lower"))
        step = cut_lineage(low.join(near, "low").select("u", F.col("lower").alias("root")))
        roots = step.withColumnRenamed("u", "node") if roots is None else cut_lineage(
            roots.join(step.select(F.col("u").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root")))
        edges = cut_lineage(
            edges.join(step.withColumnRenamed("root", "ru"), "u")
            .join(step.select(F.col("u").alias("v"), F.col("root").alias("rv")), "v")
            .where("ru <> rv").select(F.least("ru", "rv").alias("u"), F.greatest("ru", "rv").alias("v")).distinct())
        if edges.isEmpty():
            return roots
