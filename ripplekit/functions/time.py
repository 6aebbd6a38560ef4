"""Time arithmetic on epoch milliseconds, exact in integers."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def epoch_millis(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def from_millis(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("bigint")


def interval_micros(spark: SparkSession, text: str) -> int:
    """Length of an interval such as ``10 minutes``."""
    return spark.sql("SELECT unix_micros(timestamp_micros(0) + CAST(:text AS INTERVAL))", args={"text": text}).first()[0]
