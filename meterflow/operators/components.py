"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import work_dir
from meterflow.sources.store import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` in any direction, of any type that has an order. Each round
    points the larger neighbours of a node, then the smaller ones, at its smallest neighbour, which
    shortens long chains quickly; it ends when every node points at its root.
    Neighbours are reduced to a minimum and never collected, so a node with very
    many links is no burden. Every round is stored in the shared work folder.
    """

    def stored(edges: DataFrame) -> DataFrame:
        return write_once(edges, work_dir(links.sparkSession, "links", fresh=True))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        small = large.join(low, "u").select(F.explode(ends).alias("e")).select("e.*").where("u <> v").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
