"""Connected components of an edge table, without gathering edges in one place.

Alternates the large-star and small-star steps: every node points its larger
neighbours, then all its neighbours, to the smallest one seen. Each step is an
aggregate and a join, a hub's edges are split by adaptive execution, and the
edge table is checkpointed after each round, so a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


def _fingerprint(edges: DataFrame):
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``a`` and ``b`` name integer columns; loops, repeated edges and edges with a
    null end are ignored. A node without a row is its own component. An empty
    edge table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    stars = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct().checkpoint()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        passed = large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = passed.unionByName(low.withColumnRenamed("low", "v")).distinct().checkpoint()
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
