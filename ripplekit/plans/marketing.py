"""App-marketing jobs: channel counts and the click/browse interval join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.time import epoch_millis, floor_div
from ripplekit.operators.scan import Running, running
from ripplekit.sources.tables import read_table


def marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def channel_counts(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Events per (window, channel, behaviour), uninstalls excluded; nulls form their own groups."""
    kept = marketing(spark, data_dir).where(F.col("behaviour").isNull() | (F.col("behaviour") != "UNINSTALL"))
    return (kept.groupBy(F.window("ts", size).alias("w"), "channel", "behaviour")
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel",
                    "behaviour", "event_count"))


def channel_install_rate(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Installs per browse of each channel and hour; null where nobody browsed."""
    counted = (marketing(spark, data_dir).where(F.col("behaviour").isin("BROWSE", "INSTALL"))
               .groupBy(F.window("ts", size).alias("w"), "channel")
               .agg(F.count_if(F.col("behaviour") == "BROWSE").alias("browses"),
                    F.count_if(F.col("behaviour") == "INSTALL").alias("installs")))
    return counted.select(F.col("w.start").alias("window_start"), "channel", "browses", "installs",
                          F.try_divide("installs", "browses").alias("install_rate"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each install with the same user's last click before it, however long ago.

    Clicks of one time count as one, with the smallest channel. Clicks and
    installs are scanned in one order, a click before an install of its time.
    """
    events = marketing(spark, data_dir).select("user_id", "ts", "channel", "behaviour")
    clicks = (events.where("behaviour = 'CLICK'").groupBy("user_id", "ts").agg(F.min("channel").alias("channel"))
              .select("user_id", "ts", F.lit(0).alias("step"), F.struct("ts", "channel").alias("click")))
    installs = events.where("behaviour = 'INSTALL'").select("user_id", "ts", F.lit(1).alias("step"), "channel")
    scanned = running(installs.unionByName(clicks, allowMissingColumns=True), ["user_id"], ["ts", "step"],
                      [Running("last_click", "max", "click")])
    return scanned.where("step = 1").select(
        "user_id", F.col("ts").alias("install_ts"), F.col("channel").alias("install_channel"),
        F.col("last_click.ts").alias("click_ts"), F.col("last_click.channel").alias("click_channel"))


def interval_join(spark: SparkSession, data_dir: str, lower_ms: int = 600_000) -> DataFrame:
    """Each click paired with the same user's browses in ``[click - lower, click]``.

    Both sides are bucketed by ``lower_ms`` of event time and joined on
    (user, bucket); a click looks at its own and the previous bucket. A busy
    user therefore only pairs rows that are close in time, never all its rows.
    """
    events = marketing(spark, data_dir)
    clicks = events.where(F.col("behaviour") == "CLICK").select(
        "user_id", F.col("ts").alias("click_ts"), F.col("channel").alias("click_channel"))
    browses = events.where(F.col("behaviour") == "BROWSE").select(
        "user_id", F.col("ts").alias("browse_ts"), F.col("channel").alias("browse_channel"),
        floor_div(epoch_millis("ts"), lower_ms).alias("bucket"))
    cb = floor_div(epoch_millis("click_ts"), lower_ms)
    clicks = clicks.withColumn("bucket", F.explode(F.array(cb - 1, cb)))
    lo = F.col("click_ts") - F.make_interval(secs=F.lit(lower_ms / 1000))
    return (clicks.join(browses, ["user_id", "bucket"])
            .where((F.col("browse_ts") >= lo) & (F.col("browse_ts") <= F.col("click_ts")))
            .select("user_id", "click_ts", "browse_ts", "click_channel", "browse_channel"))
