"""Connected components of links held in a table, by rounds of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.sources import materialize


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them all.

    ``upward`` moves larger neighbours only; otherwise the node and its smaller neighbours move. A node
    with very many neighbours is reduced to a minimum before the exchange and joined back, never gathered.
    """
    if upward:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = edges.join(least, "a")
    if upward:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    others = moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(a, b)``: each linked node and the smallest node it can reach; that node itself has no row.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered; text is ordered by code point. Rounds alternate between
    moving larger and smaller neighbours to the smallest one until nothing changes, a number of rounds that grows with
    the logarithm of the nodes.
    """
    now = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state
        now = materialize(_to_smallest(_to_smallest(now, True), False))
