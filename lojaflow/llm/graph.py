"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lojaflow.sources.store import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """The different links (a, b), each with the smallest b that its a is linked to."""
    return links.repartition("a").distinct().withColumn("least", F.min("b").over(Window.partitionBy("a")))


def members(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of the links (a, b), two bigint columns, that are linked to a smaller one; root is the smallest.

    Each round ties the larger neighbours of every node to its smallest one, then the smaller neighbours too, until
    nothing changes; the number of rounds grows with the logarithm of the nodes. Links stay in Spark, and a round
    shuffles them twice, by the node whose neighbours are compared: one task gets all links of a node, two numbers each,
    and may spill them. A count and a sum of hashes, taken while a round's links are checkpointed, tell whether they
    changed. With the checkpoint, a lost executor doesn't set the work back.
    """
    checkpoint_root(links.sparkSession)

    kept = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        both = _with_least(kept.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))))
        large = _with_least(both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        now = Observation()
        kept = (
            large.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .observe(now, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")).checkpoint()
        )
        if now.get == before:
            return kept.toDF("node", "root")
        before = now.get


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b) between different nodes, those that are roots themselves included."""
    found = members(links)
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
