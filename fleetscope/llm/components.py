"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to one row (node, root) per node, root being the component's smallest node.

    Alternates two rewritings until nothing changes: every node links its
    larger neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest of them.  The number of rounds grows with the
    logarithm of the longest chain.  Minima are aggregated before the shuffle,
    and the join back to the edges is one that Spark splits where a node has
    very many of them.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        joined = wide.join(least, "a")
        links = staged(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Equal sums of two hashes over all links: the same set of links.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                        F.sum(F.hash("b", "a").cast("long"))).first()
        if now == mark:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        mark = now
