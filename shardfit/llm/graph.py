"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.llm.tables import saved


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node of an edge list with the smallest node of its component.

    ``edges`` holds pairs of ordered values such as longs, in any direction and
    with repeats or self-loops; a null on either side is no edge.  Returns
    ``node`` and ``component``.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours.  Each round
    is written out, so a lost executor repeats one round at most.  Hot nodes are
    summed up before the shuffle, and their join partner is one row.
    """
    low, high = F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    start = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(low, high)
    now, before = saved(start.distinct(), "graph"), None
    while True:
        summary = now.where("a < b").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == before:
            break
        before = summary
        # larger neighbours of each node go to the smallest of all its neighbours
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("a <= b").join(least, "a").select(F.least("a", "least").alias("a"), "b").distinct()
        # smaller neighbours of each node, and the node itself, go to the smallest
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        now = saved(small.distinct(), "graph")
    return now.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
