"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the component's smallest node) of all linked nodes.

    links has two columns of node numbers. Alternating star contraction: every
    node hands its larger, then its smaller neighbours to the smallest one
    near, until all components are stars around their smallest node. Minimums
    are pre-aggregated before they are shuffled, so a hub is no hot spot.
    """
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        near = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (both.filter(F.col("v") > F.col("u")).join(near, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        near = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(near, "u")
        edges = (small.filter(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(near).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).toDF("node", "component")
