"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.sources.scratch import stage


def components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node but the roots.

    Each round points every node at its least neighbour below it, hands its other lower
    neighbours to that one, and then skips a level, so paths shrink by half. Rounds are
    stored, which cuts the lineage. No neighbour list is ever gathered in one place. Loops,
    repeated edges and edges with a null end change nothing."""
    ends = F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    links = stage(edges.where(F.col(left) != F.col(right)).select(*ends).distinct(), "component-links")
    while True:
        roots = stage(links.groupBy("node").agg(F.min("parent").alias("root")), "component-roots")
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        raised = roots.join(above, "root", "left").select(
            "node", F.coalesce("above", "root").alias("parent"), F.col("above").isNotNull().alias("moved")
        )
        others = links.join(roots, "node").where("parent <> root").select(
            F.greatest("parent", "root").alias("node"), F.least("parent", "root").alias("parent"), F.lit(True).alias("moved")
        )
        links = stage(raised.unionByName(others).groupBy("node", "parent").agg(F.max("moved").alias("moved")), "component-links")
        if links.where("moved").isEmpty():
            return roots
