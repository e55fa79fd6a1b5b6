"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Each round points the larger neighbours of a node at its smallest one, then the node itself, until every
    node points at the smallest of its component. A round takes aggregates and joins only, and its result
    is checkpointed. Links of a node to itself or to null are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    stars = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node")
        stars = (small.where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
                 .unionByName(least.select("node", F.col("least").alias("component"))).distinct().checkpoint())
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if before == state:
            return stars
