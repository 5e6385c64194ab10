"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.session import RoundStore


def connected_roots(links: DataFrame, label: str) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the group's smallest node.

    ``links`` has two long columns. Each round points every node's larger
    neighbours at its smallest one, then each node's smaller neighbours at
    the smallest of them, until the links are stars around the roots. The
    number of rounds grows with the logarithm of the longest path. Rounds are
    written to the checkpoint folder, so a lost executor repeats one round.
    """
    a, b = links.columns
    store = RoundStore(links.sparkSession, label)
    stars = store.write(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars
        state = seen
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        wide = (both.join(lowest, "node").where("root > node")
                .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = wide.groupBy("node").agg(F.min("root").alias("low"))
        narrow = (wide.join(lowest, "node")
                  .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("s"))
                  .select("s.*").where("node != root").distinct())
        stars = store.write(narrow)
        store.release()
