"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that its links reach.

    ``links`` has two columns of node ids; direction and repeats do not
    matter, and links that hold a null or join a node to itself are ignored.
    Returns ``(node, component)`` for every node with a link.  Every round
    hooks each node's neighbours to the smallest node among them, first the
    larger ones and then the smaller ones, until only stars are left.  Only
    minima are gathered per node, so a node with very many links is no
    burden.
    """
    a, b = links.columns
    edges = stored(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("component"))), "links")
    before = None
    while True:
        both = edges.union(edges.select("component", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        hooked = both.where("next > node").join(least, "node").select(
            F.col("next").alias("node"), F.least("node", "least").alias("component"))
        least = hooked.groupBy("node").agg(F.min("component").alias("least"))
        under = hooked.join(least, "node")
        edges = stored(_downward(under.select("node", F.col("least").alias("component")).union(
            under.select("component", "least"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("node <> component").select(
        F.greatest("node", "component").alias("node"), F.least("node", "component").alias("component")).distinct()
