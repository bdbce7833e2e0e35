"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) of every node in ``links`` (a, b), in any order.

    Each round hooks every node's neighbours to the smallest of them (large
    star, then small star), which halves the depth of what is left; it ends when
    a round changes nothing. Rounds grow with the logarithm of the longest path.
    Every round is checkpointed, which cuts the lineage and lets it survive
    lost executors. No node's neighbours are ever gathered into a list: a node
    with very many links is aggregated in parts, and its join is split.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // LINKS_PER_TASK)
    links = links.coalesce(tasks)
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # Larger neighbours go to the smallest node around.
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.coalesce(tasks).distinct().coalesce(tasks)
        # Smaller neighbours, and the node itself, do so too.
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(low, "a")
        links = (
            joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
