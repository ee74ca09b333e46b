"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import store


def _stars(links: DataFrame) -> DataFrame:
    """Hang every neighbour of ``u``, and ``u``, on the least node among them.

    The least neighbour is a grouped minimum joined back, so a node with very
    many neighbours is combined in the map tasks and may be split by the join.
    """
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(least, "u")


def connected_components(edges: DataFrame, kind: str = "components") -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is the least node.

    Alternates two steps that keep components whole and make them flatter
    (neighbours above a node move to its least neighbour, then those below it)
    until nothing moves: about log(n) rounds, each written to the shared folder.
    Self-links, repeated and reversed edges change nothing.
    """
    links = store(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), kind)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        small = _stars(large)
        flat = small.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                              F.struct("u", F.col("m").alias("v")))).alias("e"))
        after = store(flat.select("e.u", "e.v").where("u != v").distinct(), kind)
        moved = after.join(links, ["u", "v"], "left_anti").limit(1).count()
        same_size = after.count() == links.count()
        links = after
        if not moved and same_size:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
