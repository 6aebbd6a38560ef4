"""Distinct shop visitors of any span of hours, from stored hourly summaries.

An hour's summary is a theta sketch: a bounded sample of its users' hashes.
Sketches can be united and intersected, so the raw lines are read only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.session import scratch_dir
from ripplekit.sources.lines import parse_behaviour_lines
from ripplekit.sources.tables import read_table

# A sketch keeps up to 2 ** SKETCH_BITS hashes; the standard error is about 0.8 %.
SKETCH_BITS = 14


def _rounded(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch).cast("bigint")


def store_hourly_visitors(spark: SparkSession, data_dir: str, path: str, bits: int = SKETCH_BITS) -> DataFrame:
    """Write one row per hour with page views, ``window_start`` and ``users``, to a new table; return it."""
    views = parse_behaviour_lines(read_table(spark, data_dir, "behaviour_lines")).rows.where("behaviour = 'pv'")
    summaries = views.groupBy(F.window("ts", "1 hour").start.alias("window_start")).agg(
        F.theta_sketch_agg("user_id", bits).alias("users"))
    summaries.write.parquet(path)
    return spark.read.parquet(path)


def visitors_between(summaries: DataFrame, start: dt.datetime, end: dt.datetime, bits: int = SKETCH_BITS) -> int:
    """Estimated number of different visitors in the hours from ``start`` up to ``end``."""
    span = summaries.where((F.col("window_start") >= start) & (F.col("window_start") < end))
    return span.agg(F.coalesce(_rounded(F.theta_union_agg("users", bits)), F.lit(0))).first()[0]


def rolling_visitors(spark: SparkSession, data_dir: str, hours: int = 24, path: str | None = None) -> DataFrame:
    """Per hour: its visitors, those of the ``hours`` that end with it, and those who come back in the next hour.

    The summaries stay at ``path`` for later questions (default: under the checkpoint folder).
    """
    summaries = store_hourly_visitors(spark, data_dir, path or scratch_dir(spark, "hourly-visitors"))
    later = F.explode(F.sequence("window_start", F.col("window_start") + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR")))
    spans = (summaries.select(later.alias("window_start"), "users").groupBy("window_start")
             .agg(_rounded(F.theta_union_agg("users", SKETCH_BITS)).alias("day_visitors")))
    following = summaries.select((F.col("window_start") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), F.col("users").alias("next_users"))
    return (summaries.join(spans, "window_start").join(following, "window_start", "left")
            .select("window_start", _rounded("users").alias("visitors"), "day_visitors",
                    F.coalesce(_rounded(F.theta_intersection("users", "next_users")), F.lit(0)).alias("returning_visitors")))
