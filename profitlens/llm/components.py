"""Connected components of a link table, by stars that shrink towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until the links form stars around the smallest nodes:
    first every node ties its larger neighbours to its smallest one, then it
    ties its smaller neighbours and itself to it. Both keep components whole
    and take a number of rounds that grows with the logarithm of their size.
    Each round is written to the shared folder. Rows with a null are ignored.
    """
    pairs = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node that is the smallest of its neighbours keeps its own links; the step above covers them.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = F.explode(F.array("b", "a")).alias("a")
        pairs = saved(larger.join(least, "a").select(tied, F.col("least").alias("b")).where("a <> b").distinct(), "pairs")
        # In a star every outer node has one link, and no centre is an outer node.
        ends = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.lit(None).alias("b")))
        loose = ends.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.count("b").alias("links"), F.count("*").alias("ends"))
        if loose.where("least < most or (links > 0 and links < ends)").count() == 0:
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
