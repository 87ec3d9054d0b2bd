"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Return (node, root): every node of ``links`` (a, b) with the smallest node it reaches.

    Alternates two steps until nothing changes. First each node hands its smallest neighbour
    to its larger neighbours, then to its smaller ones. Both are an aggregate and a join, so
    a node with very many links is summed before it is shuffled. The number of steps grows
    with the logarithm of the longest path. Nodes without a link to another are left out.
    """
    stars = cut_lineage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        raised = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        lowered = raised.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"),
        )
        stars = cut_lineage(lowered.filter("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum("b")).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct()
    )
