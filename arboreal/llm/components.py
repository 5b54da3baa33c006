"""Connected components of a link table by randomised contraction.

In each round every node looks at itself and its neighbours and takes the
first one as its representative; links are then redrawn between
representatives.  Rounds take turns between two orders.  By id, a group around
its smallest member is done at once.  By a fresh hash, the number of linked
nodes falls by a constant factor whatever the graph looks like, so long chains
end soon too.  No group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboreal.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Representative of every linked node: (node, root), equal for all nodes that links connect.

    ``links`` has the bigint columns ``a`` and ``b``; each link may be given
    once or in both directions, repeatedly, or from a node to itself.  A link
    with a null end counts for nothing.  An empty table gives no nodes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut(both.where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        by_id, seed = len(steps) % 2 == 0, F.lit(len(steps))
        nearest = F.min(F.struct((F.lit(0) if by_id else F.xxhash64("b", seed)).alias("h"), F.col("b").alias("n")))
        own = F.struct((F.lit(0) if by_id else F.xxhash64("a", seed)).alias("h"), F.col("a").alias("n"))
        chosen = cut(edges.groupBy("a").agg(nearest.alias("m")).select(F.col("a").alias("node"), F.least("m", own)["n"].alias("root")))
        steps.append(chosen)
        moved = edges.join(chosen.withColumnRenamed("node", "a"), "a").select(F.col("root").alias("a"), "b")
        moved = moved.join(chosen.select(F.col("node").alias("b"), F.col("root").alias("to")), "b")
        edges = cut(moved.select("a", F.col("to").alias("b")).where("a <> b").distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # A node's final root is that of its representative, if that one moved on in a later round.
    result = steps.pop()
    while steps:
        later = result.select(F.col("node").alias("root"), F.col("root").alias("last"))
        result = steps.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return result
