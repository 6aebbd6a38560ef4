"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplekit.sources.tables import written


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (``node`` > ``root``)."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = (both.where("root > node").join(least, "node")
             .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    return (large.join(least, "node")
            .select(F.inline(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                                     F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
            .where("node > root").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, ``root``, for nodes that are not roots.

    ``edges`` has two columns of one orderable type, in any direction and
    with repeats; loops and null ends are ignored. Every step runs on grouped
    minima and plain joins, so a node with very many links is spread out.
    """
    a, b = edges.columns
    edges = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("node > root").distinct(), "edges")
    state = None
    while True:
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == last:
            return edges
        edges = written(_contract(edges), "edges")
