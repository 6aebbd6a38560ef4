"""Top-N per group with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n without gaps.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
