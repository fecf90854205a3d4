"""Groups of rows that are connected by links, however long the chains and large the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.workspace import checkpoint_root

#: A node with more than one in CROWD of all links is looked up apart, so at most 2 * CROWD nodes are.
CROWD = 1000


def _with_lowest(links: DataFrame, total: int) -> DataFrame:
    """Add ``m``, the smallest ``v`` linked to the same ``u``.

    The links of a crowded node would all go to one task, so these nodes' few results are
    sent to every task instead, and their links are spread by ``v``.
    """
    lowest = links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("links"))
    crowded = lowest.where(F.col("links") > max(total // CROWD, CROWD)).select("u", F.col("m").alias("known"))
    # never true, but not a constant, which the planner would take out of the join's keys
    apart = (F.col("links") < 0).cast("long").alias("part")
    spread = F.when(F.col("known").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("v"), F.lit(CROWD)))
    return (links.join(F.broadcast(crowded), "u", "left").withColumn("part", spread)
            .join(lowest.select("u", "m", apart), ["u", "part"], "left")
            .select("u", "v", F.coalesce("known", "m").alias("m")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one ordered type; direction and repeats do not matter,
    and links of a node to itself are ignored. Returns ``node`` and ``component`` for
    every node that reaches a smaller one; the others are their own component. Each step
    turns neighbourhoods into stars around their smallest node, so long chains shrink fast.
    Steps are checkpointed in the shared folder, and only counts and a checksum reach the driver.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u != v").distinct().checkpoint())
    seen, total = None, edges.count()
    while True:
        both = _with_lowest(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), total)
        large = both.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct().checkpoint()
        near = _with_lowest(large, total)
        edges = (near.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .unionByName(near.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, total = state, state[0]
