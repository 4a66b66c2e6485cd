"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links`` (``a``, ``b``).

    Two steps alternate until nothing changes.  First every node hands its larger
    neighbours on to its smallest one, then its smaller neighbours and itself.
    Links so become stars around the smallest node, long chains within few rounds.
    Each round is written once; it never has more links than there were.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        links = stored(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        # Every round lowers some end of a link until only stars are left.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
