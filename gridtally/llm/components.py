"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Steps between two looks at whether all is done. Most tables of links need no more.
STEPS = 2


def _closer(links: DataFrame) -> DataFrame:
    """Link larger neighbours of every node to its smallest neighbour, then smaller ones."""
    of_node = Window.partitionBy("a")
    both = (links.select(F.explode(F.array_distinct(F.array(
                F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).alias("link"))
            .select("link.*").repartition("a").distinct())
    large = (both.withColumn("least", F.least("a", F.min("b").over(of_node))).where("b >= a")
             .select(F.col("b").alias("a"), F.col("least").alias("b")).repartition("a").distinct())
    return (large.withColumn("least", F.min("b").over(of_node))
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b: long) to the smallest node it is linked to.

    Returns node, component. Links are moved closer to the smallest node of their
    component until each node has one link, to a node that has none to smaller ones.
    No step makes more links than there were.
    """
    # Tasks drop their own repeats before anything is sent twice, once for each end.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        for _ in range(STEPS):
            links = _closer(links)
        links = links.checkpoint()
        # The end of a link must lead to itself alone, its start to that end alone.
        leads = (links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), "b"))).alias("lead"))
                 .select("lead.*").groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("most")))
        if not leads.agg(F.max(F.col("component") < F.col("most"))).first()[0]:
            return leads.select("node", "component")
