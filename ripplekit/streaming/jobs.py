"""Continuous jobs with Spark's built-in stateful operators.

Windowed counts use ``withWatermark`` so state for closed windows is dropped;
update mode emits a window's new value whenever it changes, and the final
result is the last value per key. Rankings (top-N) are made inside the
micro-batch that closes a window, from counts stored with the checkpoint,
because streaming plans do not allow ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.time import floor_div, interval_micros
from ripplekit.operators.windows import near_top, ranked_windows, slot_runs, top_of_runs, windows_per_row
from ripplekit.sources.lines import parse_access_lines, parse_behaviour_lines
from ripplekit.plans.words import tokens
from ripplekit.streaming.runtime import TimedRows, new_run, run_until_caught_up, table_stream


def _page_view_stream(spark: SparkSession, data_dir: str, delay: str) -> DataFrame:
    rows = parse_behaviour_lines(table_stream(spark, data_dir, "behaviour_lines")).rows
    return rows.where(F.col("behaviour") == "pv").withWatermark("ts", delay)


def _windowed_counts(spark, data_dir, job, stream, keys, window, count_name, checkpoint, output):
    counts = stream.groupBy(window.alias("w"), *keys).agg(F.count(F.lit(1)).alias(count_name)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, count_name)
    run = new_run(spark, job, checkpoint, output)
    log = run.changelog("counts")
    run_until_caught_up(counts, run, log.write)
    return log.latest(spark, ["window_start"] + keys)


def _ranked_on_close(spark: SparkSession, job: str, stream: DataFrame, key: str, size: str, slide: str, count_name: str,
                     n: int, delay: str, checkpoint: str | None, output: str | None) -> DataFrame:
    """Top ``n`` keys per window, each window ranked once, when it closes.

    A window closes with the micro-batch that brings event time, less
    ``delay``, to its end; rows that come later don't count in it. A
    micro-batch adds its counts per key and slide to the checkpoint, not one
    for each of the many windows that a row lies in. Windows still open when
    the available input ends are ranked from there.
    """
    size_ms, slide_ms, delay_ms = (interval_micros(spark, length) // 1_000 for length in (size, slide, delay))
    fan = windows_per_row(size_ms, slide_ms)
    run = new_run(spark, job, checkpoint, output)
    log, counts = run.changelog("rankings"), TimedRows(spark, run, "counts", "last_ms")

    def closed(largest_ms: int | None) -> int | None:
        return None if largest_ms is None else (largest_ms - delay_ms) // slide_ms

    def rank(batch_id: int, after: int | None, up_to: int | None) -> DataFrame:
        """Windows with end indexes over ``after``, up to ``up_to``."""
        per_slot = counts.rows(batch_id)
        if after is not None:
            per_slot = per_slot.where(F.col("slot") > after - fan)
        per_slot = near_top(per_slot, key, count_name, n, fan)
        runs = slot_runs(per_slot.groupBy(key, "slot").agg(F.sum(count_name).alias(count_name)), [key], fan, count_name)
        if after is not None:
            runs = runs.withColumn("e", F.greatest("e", F.lit(after + 1)))
        if up_to is not None:
            runs = runs.withColumn("until", F.least("until", F.lit(up_to + 1)))
        return ranked_windows(top_of_runs(runs.where("e < until"), key, count_name, n, fan), key, size_ms, slide_ms, count_name).select(
            "window_start", "window_end", "rank", key, count_name)

    def sinks(batch: DataFrame, batch_id: int) -> None:
        ms = F.unix_millis("ts")
        new = batch.groupBy(key, floor_div(ms, slide_ms).alias("slot")).agg(F.count(F.lit(1)).alias(count_name), F.max(ms).alias("last_ms"))
        before, now = counts.add(new, batch_id, size_ms + slide_ms + delay_ms)
        ranked = rank(batch_id, closed(before), closed(now))
        log.write(ranked if now is not None else ranked.limit(0), batch_id)

    run_until_caught_up(stream.select(key, "ts"), run, sinks, mode="append")
    last, largest = counts.end()
    return log.rows(spark).drop("batch_id").unionByName(rank(last, closed(largest), None))


def hot_items_stream(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 minutes",
                     n: int = 3, delay: str = "0 seconds", checkpoint: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Top items per sliding window over the behaviour file read as a growing
    stream, each window's ranking emitted once the window closes."""
    stream = parse_behaviour_lines(table_stream(spark, data_dir, "behaviour_lines")).rows.where(F.col("behaviour") == "pv")
    return _ranked_on_close(spark, "hot_items", stream, "item_id", size, slide, "view_count", n, delay, checkpoint, output)


def hot_urls_stream(spark: SparkSession, data_dir: str, size: str = "10 minutes", slide: str = "5 seconds",
                    n: int = 5, delay: str = "0 seconds", brokers: str | None = None, topic: str | None = None,
                    group_id: str | None = None, checkpoint: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Top URLs per sliding window over access-log lines from a topic (or a
    growing file), each window's ranking emitted once the window closes."""
    if brokers and topic:
        from ripplekit.sources.connectors import read_topic
        lines = read_topic(spark, brokers, topic, group_id)
    else:
        lines = table_stream(spark, data_dir, "access_lines")
    return _ranked_on_close(spark, "hot_urls", parse_access_lines(lines).rows, "url", size, slide, "request_count", n, delay,
                            checkpoint, output)


def page_views_stream(spark: SparkSession, data_dir: str, size: str = "1 hour", delay: str = "0 seconds",
                      checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Hourly page views as a continuous job."""
    stream = _page_view_stream(spark, data_dir, delay)
    return _windowed_counts(spark, data_dir, "page_views", stream, [], F.window("ts", size), "page_views",
                            checkpoint, output)


def unique_visitors_stream(spark: SparkSession, data_dir: str, size: str = "1 hour", delay: str = "0 seconds",
                           checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Exact hourly distinct visitors: a watermarked de-duplication of (window, user)
    whose state is dropped once the window closes, counted per window."""
    stream = _page_view_stream(spark, data_dir, delay)
    firsts = (stream.select(F.window("ts", size).alias("w"), "user_id").dropDuplicates(["w", "user_id"])
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id"))
    run = new_run(spark, "unique_visitors", checkpoint, output)
    log = run.changelog("first_visits")
    run_until_caught_up(firsts, run, log.write, mode="append")
    return (log.rows(spark).groupBy("window_start", "window_end")
            .agg(F.count_distinct("user_id").alias("visitors")))


def unique_visitors_approx_stream(spark: SparkSession, data_dir: str, size: str = "1 hour",
                                  delay: str = "0 seconds", lg_config_k: int = 14,
                                  checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Estimated hourly distinct visitors; each window keeps one fixed-size sketch in state."""
    stream = _page_view_stream(spark, data_dir, delay)
    est = stream.groupBy(F.window("ts", size).alias("w")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("visitors_estimate")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors_estimate")
    run = new_run(spark, "unique_visitors_approx", checkpoint, output)
    log = run.changelog("estimates")
    run_until_caught_up(est, run, log.write)
    return log.latest(spark, ["window_start"])


def channel_counts_stream(spark: SparkSession, data_dir: str, size: str = "5 seconds", delay: str = "10 seconds",
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Marketing events per (window, channel, behaviour), uninstalls excluded, as a continuous job."""
    events = table_stream(spark, data_dir, "marketing_events")
    kept = events.where(F.col("behaviour").isNull() | (F.col("behaviour") != "UNINSTALL")).withWatermark("ts", delay)
    latest = _windowed_counts(spark, data_dir, "channel_counts", kept, ["channel", "behaviour"],
                              F.window("ts", size), "event_count", checkpoint, output)
    return latest.select("window_start", "window_end", "channel", "behaviour", "event_count")


def word_count_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Running word totals emitted per micro-batch; the final result is the last total per word."""
    lines = table_stream(spark, data_dir, "word_lines")
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    run = new_run(spark, "word_count", checkpoint, output)
    log = run.changelog("totals")
    run_until_caught_up(counts, run, log.write)
    return log.latest(spark, ["word"])


def freezing_alarm_stream(spark: SparkSession, data_dir: str, threshold: float = 32.0,
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Every reading to one sink and alarms to another, exactly once per micro-batch."""
    readings = table_stream(spark, data_dir, "sensor_readings")
    flagged = readings.select("sensor_id", "ts", "temperature", "seq",
                              F.coalesce(F.col("temperature") < threshold, F.lit(False)).alias("is_alarm"))
    run = new_run(spark, "freezing_alarm", checkpoint, output)
    all_log, alarm_log = run.changelog("readings"), run.changelog("alarms")

    def sinks(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        all_log.write(batch, batch_id)
        alarm_log.write(batch.where("is_alarm"), batch_id)
        batch.unpersist()

    run_until_caught_up(flagged, run, sinks, mode="append")
    return all_log.rows(spark).drop("batch_id")


def live_sensor_averages(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Mean temperature per sensor in windows of the job's own wall-clock time
    (``current_timestamp()`` of each micro-batch)."""
    readings = table_stream(spark, data_dir, "sensor_readings").withColumn("proc_time", F.current_timestamp())
    avgs = (readings.withWatermark("proc_time", "0 seconds")
            .groupBy("sensor_id", F.window("proc_time", size).alias("w"))
            .agg(F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("reading_count"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temp", "reading_count"))
    run = new_run(spark, "live_sensor_averages", checkpoint, output)
    log = run.changelog("averages")
    run_until_caught_up(avgs, run, log.write)
    return log.latest(spark, ["sensor_id", "window_start"])


def group_count_sql_stream(spark: SparkSession, data_dir: str, view: str = "readings_stream",
                           checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """The per-sensor SQL count over a streaming view, re-emitted for every
    sensor whose count changes in a micro-batch; the final result is the last
    count per sensor."""
    table_stream(spark, data_dir, "sensor_readings").createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT sensor_id, count(sensor_id) AS reading_count FROM {view} GROUP BY sensor_id")
    run = new_run(spark, "group_count_sql", checkpoint, output)
    log = run.changelog("counts")
    run_until_caught_up(counts, run, log.write)
    return log.latest(spark, ["sensor_id"])


def watermark_audit_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Each order and payment event with the watermark in force when the job handled it.

    A stream's watermark is its largest time so far less 1 ms; the lower one of
    both streams holds, from the next micro-batch on. It is null until both
    streams had an event. The largest times are stored with each micro-batch,
    because a restarted query remembers the common watermark only, not which
    stream was behind. Late events are reported like any other.
    """
    orders, payments = (table_stream(spark, data_dir, name).select(F.lit(source).alias("source"), "seq", "ts")
                        for name, source in (("order_events", "order"), ("pay_events", "payment")))
    run = new_run(spark, "watermark_audit", checkpoint, output)
    log, largest = run.changelog("audit"), run.changelog("largest_times")

    def sinks(batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("source").agg(F.max("ts").alias("ts"))
        watermark = F.lit(None).cast("timestamp")
        if batch_id:
            before = largest.batch(spark, batch_id - 1)
            lower = before.agg(F.when(F.count("*") == 2, F.unix_millis(F.min("ts")) - 1)).first()[0]
            watermark = F.timestamp_millis(F.lit(lower).cast("bigint"))
            seen = seen.unionByName(before).groupBy("source").agg(F.max("ts").alias("ts"))
        log.write(batch.withColumn("watermark", watermark), batch_id)
        largest.write(seen, batch_id)

    run_until_caught_up(orders.unionByName(payments), run, sinks, mode="append")
    return log.rows(spark).drop("batch_id")
