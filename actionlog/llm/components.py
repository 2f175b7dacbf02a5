"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b); root is the smallest node reachable.

    Edges are turned into stars in rounds: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of rounds grows with the logarithm of the longest path. All work is sums and
    joins on narrow rows; checkpoint() keeps each round's edges in the shared
    folder, so a lost executor costs one round at most. Edges with a null end
    and loops are left out.
    """
    known = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = known.union(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        known = checkpointed(small.where("a <> b").distinct())
        now = known.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = known.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return known.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        state = now
