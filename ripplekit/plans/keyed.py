"""Jobs over ``key seconds`` socket lines: event-time window counts under a
replayed watermark, late-row routing, allowed lateness, early firing and
event-time follow-up timers.

The watermark of a row is the largest event time among earlier good rows
(by ``seq``) minus the delay; a window is closed for a row once that
watermark reaches ``window_end - 1 ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.functions.time import epoch_millis, floor_div, from_millis
from ripplekit.operators.lateness import late_cutoffs, with_lateness
from ripplekit.operators.outputs import with_outputs
from ripplekit.operators.windows import counted_tumbling, window_columns
from ripplekit.sources.lines import parse_keyed_lines
from ripplekit.sources.tables import read_table


def keyed_rows(spark: SparkSession, data_dir: str, unit: str = "seconds"):
    return parse_keyed_lines(read_table(spark, data_dir, "keyed_lines"), unit=unit)


def ingest_keyed_lines(spark: SparkSession, data_dir: str, unit: str = "seconds",
                       rejects_path: str | None = None) -> DataFrame:
    """Typed ``(seq, key, ts, arrived_at)`` rows; bad lines go to ``rejects_path``."""
    parsed = keyed_rows(spark, data_dir, unit)
    if rejects_path:
        parsed.write_rejects(rejects_path)
    return parsed.rows.select("seq", "key", "ts", "arrived_at")


def watermark_window_count(rows: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """Count rows per (key, tumbling window), dropping rows whose window the
    replayed watermark (max earlier ts - delay) already closed."""
    counted = counted_tumbling(rows, size_ms, late_reach_ms=delay_ms - 1)
    return (counted.groupBy("key", "e").agg(F.count(F.lit(1)).alias("row_count"))
            .select("key", *window_columns("e", size_ms, size_ms), "row_count"))


def event_time_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000):
    """Counts per key in 10 s event-time windows, tolerating 5 s of disorder."""
    return watermark_window_count(keyed_rows(spark, data_dir).rows, size_ms, delay_ms)


def short_window_count(spark: SparkSession, data_dir: str, size_ms: int = 5_000, delay_ms: int = 2_000):
    """Counts per key in 5 s event-time windows with a 2 s disorder bound."""
    return watermark_window_count(keyed_rows(spark, data_dir).rows, size_ms, delay_ms)


def watermarked_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay_ms: int = 10_000):
    """Counts per key in 10 s windows under a hand-set 10 s watermark delay."""
    return watermark_window_count(keyed_rows(spark, data_dir).rows, size_ms, delay_ms)


def late_event_routing(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                       outputs: str | None = None) -> DataFrame:
    """Window counts of on-time rows plus a side output of rows whose window had closed.

    Timestamps are taken as ascending (watermark = max earlier ts - 1 ms), so a
    row is late once any earlier row reached its window end. Returns both
    outputs tagged by ``kind``; ``outputs`` names a new folder that receives
    them as separate tables.
    """
    rows = keyed_rows(spark, data_dir).rows.withColumn(
        "e", floor_div(epoch_millis("ts"), size_ms) + 1)
    cut = late_cutoffs(rows, size_ms, 0)
    flagged = with_lateness(rows, cut, "e", "is_late")
    counts = (flagged.where(~F.col("is_late")).groupBy("key", "e").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("count").alias("kind"), "key", *window_columns("e", size_ms, size_ms), "row_count",
                      F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("ts")))
    late = flagged.where("is_late").select(
        F.lit("late").alias("kind"), "key", *window_columns("e", size_ms, size_ms),
        F.lit(None).cast("bigint").alias("row_count"), "seq", "ts")
    return with_outputs(counts.unionByName(late), "kind", outputs)


def late_window_updates(spark: SparkSession, data_dir: str, size_ms: int = 5_000, delay_ms: int = 5_000,
                        lateness_ms: int = 5_000) -> DataFrame:
    """A first count per window, then a corrected total for each accepted late row.

    With ``e = window_end - 1 ms`` and the replayed watermark ``wm``: on time if
    ``wm < e``, accepted late if ``wm < e + lateness``, otherwise dropped.
    """
    rows = keyed_rows(spark, data_dir).rows.withColumn("e", floor_div(epoch_millis("ts"), size_ms) + 1)
    late1 = late_cutoffs(rows, size_ms, delay_ms - 1)
    late2 = late_cutoffs(rows, size_ms, delay_ms - 1 + lateness_ms)
    flagged = with_lateness(with_lateness(rows, late1, "e", "past_end"), late2, "e", "past_lateness")
    on_time = (flagged.where(~F.col("past_end")).groupBy("key", "e")
               .agg(F.count(F.lit(1)).alias("on_count")))
    accepted = flagged.where(F.col("past_end") & ~F.col("past_lateness")).select("key", "e", "seq")
    numbered = (accepted.join(on_time, ["key", "e"], "left")
                .withColumn("r", F.row_number().over(Window.partitionBy("key", "e").orderBy("seq")))
                .withColumn("on_count", F.coalesce("on_count", F.lit(0))))
    firsts = on_time.select("key", *window_columns("e", size_ms, size_ms),
                            F.col("on_count").alias("row_count"), F.lit(False).alias("is_update"))
    updates = numbered.select("key", *window_columns("e", size_ms, size_ms),
                              (F.col("on_count") + F.col("r")).alias("row_count"),
                              ((F.col("on_count") > 0) | (F.col("r") > 1)).alias("is_update"))
    return firsts.unionByName(updates)


def early_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                        step_ms: int = 1_000, unit: str = "seconds") -> DataFrame:
    """Running count of each (key, window) at every whole step after its first
    row up to the window end; the row at the end is final.

    Rows are first counted per (key, step); each step's count then fans out to
    the at most ``size / step`` emission times it contributes to.
    """
    if size_ms % step_ms:
        raise ValueError("window size must be a multiple of the step")
    rows = keyed_rows(spark, data_dir, unit).rows
    ms = epoch_millis("ts")
    per_step = (rows.select("key", (floor_div(ms, size_ms) + 1).alias("e"), floor_div(ms, step_ms).alias("s"))
                .groupBy("key", "e", "s").agg(F.count(F.lit(1)).alias("c")))
    last_step = F.col("e") * F.lit(size_ms // step_ms)
    fanned = per_step.select("key", "e", F.explode(F.sequence(F.col("s") + 1, last_step)).alias("b"), "c")
    totals = fanned.groupBy("key", "e", "b").agg(F.sum("c").alias("row_count"))
    return totals.select("key", *window_columns("e", size_ms, size_ms),
                         from_millis(F.col("b") * F.lit(step_ms)).alias("emit_at"), "row_count",
                         (F.col("b") == last_step).alias("is_final"))


def event_time_followups(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """One notice per distinct (key, ts + delay): timers on the same time coalesce."""
    rows = keyed_rows(spark, data_dir).rows
    return rows.select("key", (F.col("ts") + F.make_interval(secs=F.lit(delay_ms / 1000))).alias("notice_at")).distinct()
