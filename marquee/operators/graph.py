"""Linked lists and connected groups with DataFrames.

Lists are ranked by pointer jumping: each node names its predecessor (or none). Every doubling step joins the node
table with itself once, so the number of steps grows with the logarithm of the
longest list and no list is gathered into a single task. Lineage is cut with
``checkpoint()`` in the session's checkpoint folder after each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_dir


def rank_linked_lists(spark: SparkSession, nodes: DataFrame, id_col: str, pred_col: str,
                      max_steps: int = 64) -> DataFrame:
    """Adds ``head`` (first node of the node's list), ``position`` (0 at the head)
    and ``length`` (nodes in the list). Predecessor links must form simple lists."""
    checkpoint_dir(spark)
    state = nodes.select(
        "*",
        F.coalesce(F.col(pred_col), F.col(id_col)).alias("__anc"),
        F.when(F.col(pred_col).isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("__dist"),
    ).checkpoint()
    for _ in range(max_steps):
        hop = state.select(F.col(id_col).alias("__hop_id"), F.col("__anc").alias("__hop_anc"),
                           F.col("__dist").alias("__hop_dist"))
        joined = state.join(hop, F.col("__anc") == F.col("__hop_id"), "left")
        moved = F.col("__hop_anc").isNotNull() & (F.col("__hop_anc") != F.col("__anc"))
        state = joined.select(
            *[c for c in nodes.columns],
            F.when(moved, F.col("__hop_anc")).otherwise(F.col("__anc")).alias("__anc"),
            F.when(moved, F.col("__dist") + F.col("__hop_dist")).otherwise(F.col("__dist")).alias("__dist"),
            moved.alias("__moved"),
        ).checkpoint()
        if state.where("__moved").limit(1).count() == 0:
            break
        state = state.drop("__moved")
    else:
        raise RuntimeError("predecessor links do not form simple lists")
    state = state.drop("__moved") if "__moved" in state.columns else state
    lengths = state.groupBy(F.col("__anc").alias("__head")).agg(F.count(F.lit(1)).alias("length"))
    return state.join(lengths, F.col("__anc") == F.col("__head")).select(
        *nodes.columns, F.col("__anc").alias("head"), F.col("__dist").alias("position"), "length"
    )


def connected_components(links: DataFrame, max_steps: int = 64) -> DataFrame:
    """(node, component): each linked node with the least node that it reaches.

    ``links`` has two columns of one type. Links are turned towards ever smaller
    nodes: first every node hands its larger neighbours its least one, then every
    node ties its smaller neighbours to the least of them. There are never more
    links than before, so no group is gathered or expanded into pairs. Links
    with a null end, and of a node to itself alone, are left out.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    for _ in range(max_steps):
        ends = links.groupBy("node").agg(F.min("to").alias("least"), F.count("*").alias("n"))
        inner = links.join(ends.select(F.col("node").alias("to")), "to", "left_semi")
        if ends.where("n > 1").isEmpty() and inner.isEmpty():
            break
        # A node without smaller neighbours is its own least one.
        least = links.join(ends.select(F.col("node").alias("to"), "least"), "to", "left")
        links = least.select("node", F.coalesce("least", "to").alias("to")).distinct()
        ends = links.groupBy("node").agg(F.min("to").alias("least"))
        beside = links.join(ends, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = ends.select("node", F.col("least").alias("to")).unionByName(beside).distinct().checkpoint()
    else:
        raise RuntimeError("groups are still changing after the last step")
    links = links.withColumnRenamed("to", "component")
    return links.unionByName(links.select(F.col("component").alias("node"), "component").distinct())
