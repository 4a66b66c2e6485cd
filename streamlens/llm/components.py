"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import Workspace


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    Each round maps every node to the smallest node next to it (or itself) and
    keeps the links between the images, until none is left.  Stars vanish in one
    round; ids in random order, such as digests, shrink long chains by a constant
    factor a round.  The smallest neighbour is a partial aggregate, so a node with
    very many links is no hot spot.
    """
    edges = links.select("a", "b").where("a <> b")
    total = None
    while True:
        ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = work.keep(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component")), "parents")
        if total is None:
            total = step
        else:
            after = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            total = (total.join(after, "component", "left")
                     .select("node", F.coalesce("next", "component").alias("component")))
        left = step.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("component").alias("y"))
        edges = work.keep(edges.join(left, "a").join(right, "b").where("x <> y")
                          .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return total
