"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (longs ``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``, one row per node. Each pass links the neighbours of a node to its
    smallest neighbour, first the larger ones, then the smaller ones, until every component is a star. Minima are
    aggregated before the shuffle and joined back, so a node with very many neighbours needs no single task. Each
    pass is written to the checkpoint folder.
    """
    def signature(e: DataFrame):
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = materialize(_ordered(edges).distinct(), "components")
    seen = signature(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = materialize(_ordered(smaller.select("e.*")).distinct(), "components")
        last, seen = seen, signature(now)
        if seen == last:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
