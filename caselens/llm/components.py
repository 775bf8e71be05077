"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.sources.tables import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, from edges (a, b).

    Alternating star contraction: nodes move their larger neighbours, then their
    smaller ones, to the smallest node they know, until every component is one
    star. The edges never leave the executors, and each turn is checkpointed.
    Rows with a null end link nothing.
    """
    shared_dir(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = moved.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
