"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.sources.store import shared_work_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that nothing before it is computed again."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node that it can reach.

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not
    matter, and links with a null or from a node to itself are ignored. Returns
    ``node`` and ``component``, one row per linked node.

    Each pass points the larger neighbours of every node, then the smaller
    ones, at the least of them, until only stars are left. The number of passes
    grows with the logarithm of the longest chain, and a pass moves one row per
    link.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("b", "a"))
        edges = _point(both, both.where("b > a"))
        edges = kept(_point(edges, edges))
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def _point(near: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the neighbours in ``moved``, and each node, to the least node around it."""
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    shifted = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return shifted.union(least).where("a <> b").distinct()
