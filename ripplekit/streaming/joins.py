"""Joins of two streams. Spark keeps the rows of both sides in state until the
watermarks show that no later row can pair with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.streaming.runtime import new_run, run_until_caught_up, table_stream


def _slot(ts: str, seconds: int) -> Column:
    """Number of the fixed span of time that a row lies in. As a join key, it spreads a busy user or order over the state."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def clicks_with_browses(events: DataFrame, browse_events: DataFrame, lookback_s: int = 600, delay: str = "10 seconds") -> DataFrame:
    """Each click with the same user's browse events of the ``lookback_s`` seconds before it, ends included.

    Both arguments are streams of marketing events; they may be two readings of one table.
    """
    clicks = (events.withWatermark("ts", delay).where("behaviour = 'CLICK'")
              .select(F.col("user_id").alias("click_user"), F.col("ts").alias("click_ts"), F.col("channel").alias("click_channel"),
                      # What it pairs with began in its own slot or in the one before.
                      F.explode(F.array(_slot("ts", lookback_s), _slot("ts", lookback_s) - 1)).alias("click_slot")))
    browses = (browse_events.withWatermark("ts", delay).where("behaviour = 'BROWSE'")
               .select("user_id", F.col("ts").alias("browse_ts"), F.col("channel").alias("browse_channel"),
                       _slot("ts", lookback_s).alias("slot")))
    near = F.expr(f"browse_ts >= click_ts - INTERVAL {lookback_s} SECONDS AND browse_ts <= click_ts")
    pairs = clicks.join(browses, (F.col("click_user") == F.col("user_id")) & (F.col("click_slot") == F.col("slot")) & near)
    return pairs.select("user_id", "click_ts", "browse_ts", "click_channel", "browse_channel")


def orders_with_payments(orders: DataFrame, payments: DataFrame, size_s: int = 10, delay: str = "1 hour") -> DataFrame:
    """Order events and provider payments of one order whose times fall in the same window."""
    left = orders.withWatermark("ts", delay).select(
        F.col("order_id"), _slot("ts", size_s).alias("slot"), F.col("event_type").alias("order_event_type"), F.col("ts").alias("order_ts"))
    right = payments.withWatermark("ts", delay).select(
        F.col("order_id").alias("paid_order"), _slot("ts", size_s).alias("pay_slot"), F.col("event_type").alias("provider"),
        F.col("ts").alias("pay_ts"))
    # Equal windows imply this; spelled out, it tells Spark when a waiting row can go.
    near = F.expr(f"pay_ts > order_ts - INTERVAL {size_s} SECONDS AND pay_ts < order_ts + INTERVAL {size_s} SECONDS")
    pairs = left.join(right, (F.col("order_id") == F.col("paid_order")) & (F.col("slot") == F.col("pay_slot")) & near)
    return pairs.select("order_id", F.timestamp_seconds(F.col("slot") * size_s).alias("window_start"), "order_event_type",
                        "order_ts", "provider", "pay_ts")


def _run_join(pairs: DataFrame, job: str, checkpoint: str | None, output: str | None) -> DataFrame:
    run = new_run(pairs.sparkSession, job, checkpoint, output)
    log = run.changelog("pairs")
    run_until_caught_up(pairs, run, log.write, mode="append")
    return log.rows(pairs.sparkSession).drop("batch_id")


def interval_join_stream(spark: SparkSession, data_dir: str, lookback_s: int = 600, delay: str = "10 seconds",
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Clicks and the browse events before them as a continuous job.

    A row may come up to ``delay`` after one with a later time; pairs of rows
    that come later than that may be missing. A resumed job goes on from its
    checkpoint, waiting rows included.
    """
    pairs = clicks_with_browses(*(table_stream(spark, data_dir, "marketing_events") for _ in range(2)), lookback_s, delay)
    return _run_join(pairs, "interval_join", checkpoint, output)


def window_join_stream(spark: SparkSession, data_dir: str, size_s: int = 10, delay: str = "1 hour",
                       checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Order events and payments of the same window as a continuous job on two streams.

    Either stream may run ahead: rows wait until both have passed their
    window by ``delay``. A resumed job goes on from its checkpoint.
    """
    pairs = orders_with_payments(table_stream(spark, data_dir, "order_events"), table_stream(spark, data_dir, "pay_events"), size_s, delay)
    return _run_join(pairs, "window_join", checkpoint, output)
