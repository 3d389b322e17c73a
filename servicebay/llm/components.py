"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the smallest
    of its neighbours and itself, then does the same with its smaller neighbours. Each step is a grouped
    minimum and a join, so no component is gathered in one place. Links may repeat or join a node to itself.
    """
    tied = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    state = None
    while (now := tuple(tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != state:
        state = now
        both = tied.union(tied.select("b", "a")).toDF("node", "other")
        least = stored(both.groupBy("node").agg(F.min("other").alias("least")), "least")
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
        large = stored(large.distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        tied = stored(small.union(least.select("a", "least")).distinct(), "links")
    return tied.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        tied.select("b", "b").distinct()
    )
