"""Sensor-fleet jobs over the temperature stream: projections, alarms, window
aggregates on processing or event time, SQL and table surface, user-defined
functions and sinks.

``arrived_at`` is the recorded processing time of a reading, so
processing-time windows are reproducible; a live job passes
``current_timestamp()`` as its time column instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.text import jvm_hash_sql
from ripplekit.operators.state import scan_groups
from ripplekit.operators.udaf import Mean, aggregate_by
from ripplekit.sources.connectors import bulk_bodies, send_bodies, upsert_hash
from ripplekit.sources.tables import read_table

READINGS_VIEW = "readings"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its id and temperature."""
    return readings(spark, data_dir).select("seq", "sensor_id", "temperature")


def filter_rows(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Readings of one named sensor (exact match); the filter reaches the Parquet scan."""
    return readings(spark, data_dir).where(F.col("sensor_id") == sensor_id)


def freezing_alarm(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Every reading, flagged ``is_alarm`` when below ``threshold`` (null temperature: no alarm)."""
    return readings(spark, data_dir).select(
        "sensor_id", "ts", "temperature", "seq",
        F.coalesce(F.col("temperature") < threshold, F.lit(False)).alias("is_alarm"))


def _window(time_col: str, size: str, slide: str | None = None):
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def tumbling_avg(spark: SparkSession, data_dir: str, time_col: str = "arrived_at", size: str = "5 seconds"):
    """Mean temperature per sensor per tumbling window of ``time_col``."""
    return (readings(spark, data_dir).groupBy("sensor_id", _window(time_col, size).alias("w"))
            .agg(F.avg("temperature").alias("avg_temp"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "avg_temp"))


def tumbling_min_max(spark: SparkSession, data_dir: str, time_col: str = "arrived_at", size: str = "5 seconds"):
    """Lowest and highest temperature per sensor per tumbling window."""
    return (readings(spark, data_dir).groupBy("sensor_id", _window(time_col, size).alias("w"))
            .agg(F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
            .select("sensor_id", "min_temp", "max_temp", F.col("w.end").alias("end_ts")))


def sliding_min(spark: SparkSession, data_dir: str, time_col: str = "arrived_at", size: str = "10 seconds",
                slide: str = "5 seconds"):
    """Lowest temperature per sensor per sliding window."""
    return (readings(spark, data_dir).groupBy("sensor_id", _window(time_col, size, slide).alias("w"))
            .agg(F.min("temperature").alias("min_temp"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "min_temp"))


def sensor_minute_report(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Per sensor and event-time minute: count, mean, min, max and freezing alarms."""
    return (readings(spark, data_dir).groupBy("sensor_id", F.window("ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("avg_temp"),
                 F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
                 F.count(F.when(F.col("temperature") < threshold, 1)).alias("alarm_count"))
            .select("sensor_id", F.col("w.start").alias("window_start"), "reading_count", "avg_temp",
                    "min_temp", "max_temp", "alarm_count"))


def register_readings(spark: SparkSession, data_dir: str, name: str = READINGS_VIEW) -> str:
    readings(spark, data_dir).createOrReplaceTempView(name)
    return name


def table_tumble_count(spark: SparkSession, data_dir: str, time_col: str = "arrived_at",
                       size: str = "10 seconds") -> DataFrame:
    """Readings per sensor per tumbling window, written as a table-style SQL query."""
    view = register_readings(spark, data_dir)
    return spark.sql(f"""
        SELECT sensor_id, window.end AS window_end, count(sensor_id) AS reading_count
        FROM {view} GROUP BY sensor_id, window({time_col}, '{size}')""")


def group_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of readings per sensor through SQL over the registered view."""
    view = register_readings(spark, data_dir)
    return spark.sql(f"SELECT sensor_id, count(sensor_id) AS reading_count FROM {view} GROUP BY sensor_id")


def table_select_filter(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Projection and filter on the registered table, both given as string expressions."""
    view = register_readings(spark, data_dir)
    quoted = sensor_id.replace("\\", "\\\\").replace("'", "\\'")
    return spark.table(view).selectExpr("sensor_id", "temperature").where(f"sensor_id = '{quoted}'")


def sql_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of sensor_1's readings; an append-only result in streaming too."""
    view = register_readings(spark, data_dir)
    return spark.sql(f"SELECT * FROM {view} WHERE sensor_id = 'sensor_1'")


def register_hash_function(spark: SparkSession, name: str = "id_hash", factor: int = 10) -> str:
    """Register ``name(s)`` = ``s.hashCode * factor`` as a SQL function (evaluated in the JVM)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
              f"RETURN {jvm_hash_sql('s', factor)}")
    return name


def scalar_udf_hash(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """SQL query calling the registered, parameterised hash function on every reading."""
    view = register_readings(spark, data_dir)
    fn = register_hash_function(spark, "id_hash", factor)
    return spark.sql(f"SELECT seq, sensor_id, {fn}(sensor_id) AS id_hash FROM {view}")


def window_udaf(spark: SparkSession, data_dir: str, time_col: str = "arrived_at", size: str = "5 seconds"):
    """Mean temperature per sensor per window through the user-defined :class:`Mean`
    aggregate, folded per task and merged per group."""
    keyed = readings(spark, data_dir).select(
        "sensor_id", F.window(time_col, size).end.alias("window_end"), "temperature")
    return aggregate_by(keyed, ["sensor_id", "window_end"], "temperature", Mean(), "avg_temp")


def mean_and_count(sensor_id: str, start_ms: int, end_ms: int, temperatures: np.ndarray) -> tuple:
    """One row for all readings of a sensor's window; a missing temperature is NaN."""
    known = temperatures[~np.isnan(temperatures)]
    return sensor_id, float(known.mean()) if len(known) else None, len(temperatures), start_ms, end_ms


def window_apply(spark: SparkSession, data_dir: str, time_col: str = "arrived_at", size: str = "5 seconds",
                 fn: Callable[[str, int, int, np.ndarray], tuple] = mean_and_count) -> DataFrame:
    """A user function over all readings of each (sensor, window), given the key and bounds.

    There may be nearly as many windows as readings, so ``fn`` gets slices of
    a sorted array instead of a frame of its own for each window.
    """
    grouped = readings(spark, data_dir).select(
        "sensor_id", "temperature", F.window(time_col, size).alias("w")).select(
        "sensor_id", "temperature", F.unix_millis("w.start").alias("window_start_ms"),
        F.unix_millis("w.end").alias("window_end_ms"))
    columns = ["sensor_id", "avg_temp", "reading_count", "window_start_ms", "window_end_ms"]

    def each(rows: pd.DataFrame) -> pd.DataFrame:
        sensors, starts, ends = (rows[c].to_numpy() for c in ("sensor_id", "window_start_ms", "window_end_ms"))
        temperatures = rows["temperature"].to_numpy(dtype=float)
        first = np.flatnonzero(np.r_[True, (sensors[1:] != sensors[:-1]) | (starts[1:] != starts[:-1])])
        found = [fn(sensors[i], int(starts[i]), int(ends[i]), temperatures[i:j]) for i, j in zip(first, [*first[1:], len(rows)])]
        return pd.DataFrame(found, columns=columns)

    return scan_groups(grouped, ["sensor_id", "window_start_ms", "window_end_ms"], [], None,
                       "sensor_id string, avg_temp double, reading_count bigint, window_start_ms bigint, window_end_ms bigint",
                       columns, batch_fn=each)


def open_task(task_index: int) -> dict:
    return {"task": task_index, "rows": 0}


def close_task(task: dict) -> None:
    logging.getLogger(__name__).info("task %(task)d mapped %(rows)d readings", task)


def partition_map(spark: SparkSession, data_dir: str, setup: Callable[[int], dict] = open_task,
                  teardown: Callable[[dict], None] = close_task) -> DataFrame:
    """Map readings with the task's partition index; each task counts its readings
    in what ``setup`` made and hands it to ``teardown`` (by default to the log)."""
    from ripplekit.operators.tasks import map_with_lifecycle

    def tag(pdf: pd.DataFrame, task: dict, task_index: int) -> pd.DataFrame:
        task["rows"] += len(pdf)
        return pd.DataFrame({"seq": pdf["seq"], "sensor_id": pdf["sensor_id"], "task_index": task_index})

    return map_with_lifecycle(readings(spark, data_dir).select("seq", "sensor_id"), tag,
                              "seq bigint, sensor_id string, task_index int", setup, teardown)


def latest_by_key(spark: SparkSession, data_dir: str, client: Callable[[], object] | None = None) -> DataFrame:
    """Latest non-null temperature per sensor in arrival order (highest ``seq``).

    ``client`` makes a connection to a key-value store; the hash ``sensor``
    there then gets each sensor's temperature, overwriting older ones.
    """
    latest = (readings(spark, data_dir).where(F.col("temperature").isNotNull())
              .groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "ts"), "seq").alias("v"))
              .select("sensor_id", "v.temperature", "v.ts"))
    if client:
        upsert_hash(latest_hash_entries(latest), client)
    return latest


def arrival_time_followups(spark: SparkSession, data_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """One notice per distinct (sensor, arrival + delay); coalesced like processing-time timers."""
    return readings(spark, data_dir).select(
        "sensor_id", (F.col("arrived_at") + F.make_interval(secs=F.lit(delay_ms / 1000))).alias("notice_at")).distinct()


def database_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "sensor_temps",
                    user: str | None = None, password: str | None = None) -> DataFrame:
    """Append one ``(sensor, temp)`` row per reading to a database table and
    return the rows this run inserted.

    The rows are materialised once (a reliable checkpoint) so the returned
    frame is exactly what was written, even if it is evaluated again.
    """
    from ripplekit.sources.connectors import append_to_table, jdbc_settings
    url, props = jdbc_settings(spark, url, user, password)
    rows = readings(spark, data_dir).select(F.col("sensor_id").alias("sensor"), F.col("temperature").alias("temp"))
    rows = rows.checkpoint(eager=True)
    append_to_table(rows, url, table, props)
    return rows


def reading_text(ts_col: str = "ts") -> F.Column:
    """``SensorReading(id,epoch_ms,temperature)`` with the JVM's double formatting."""
    temp = F.coalesce(F.col("temperature").cast("string"), F.lit("null"))
    return F.concat(F.lit("SensorReading("), F.col("sensor_id"), F.lit(","),
                    F.unix_millis(ts_col).cast("string"), F.lit(","), temp, F.lit(")"))


def index_document(index: str, doc_type: str) -> list[F.Column]:
    """Where a reading is indexed, and its ``{"data": ...}`` document."""
    return [F.lit(index).alias("index_name"), F.lit(doc_type).alias("doc_type"),
            F.to_json(F.struct(reading_text().alias("data"))).alias("document")]


def search_index_docs(spark: SparkSession, data_dir: str, index: str = "sensor",
                      doc_type: str = "readingData", post: Callable[[str], None] | None = None,
                      batch_size: int = 2) -> DataFrame:
    """Every reading as a ``{"data": ...}`` document for the search index.

    ``post`` receives them as bodies of bulk requests, ``batch_size`` documents each.
    """
    documents = readings(spark, data_dir).select(*index_document(index, doc_type))
    if post:
        send_bodies(bulk_bodies(documents, index, doc_type, batch_size), post)
    return documents


def latest_hash_entries(latest: DataFrame, hash_name: str = "sensor") -> DataFrame:
    """``(hash, field, value)`` rows for upserting the latest temperatures."""
    return latest.select(F.lit(hash_name).alias("hash"), F.col("sensor_id").alias("field"),
                         F.col("temperature").cast("string").alias("value"))


def _running_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    from ripplekit.operators.scan import Running, running
    rows = readings(spark, data_dir).select("seq", "sensor_id", "ts", "temperature")
    return running(rows, ["sensor_id"], ["seq"],
                   [Running("n", "count"), Running("first_ts", "first", "ts"),
                    Running("min_temp", "min", "temperature")])


def running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading in arrival order: the sensor's first timestamp and its minimum so far."""
    return _running_per_sensor(spark, data_dir).select("seq", "sensor_id", "first_ts", "min_temp")


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold to (id, 0, lowest temperature): the first reading keeps its time
    in epoch milliseconds, every later one carries 0."""
    scanned = _running_per_sensor(spark, data_dir)
    return scanned.select("seq", "sensor_id",
                          F.when(F.col("n") == 1, F.unix_millis("ts")).otherwise(F.lit(0)).alias("ts_ms"),
                          "min_temp")


def retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per sensor as a changelog: retract the old count, add the new one."""
    from ripplekit.operators.scan import Running, running
    rows = readings(spark, data_dir).select("seq", "sensor_id")
    counted = running(rows, ["sensor_id"], ["seq"], [Running("n", "count")])
    return count_changes(counted)


def count_changes(counted: DataFrame) -> DataFrame:
    """For the ``n``-th reading of a sensor: the old count taken back, unless there is none, then the new one."""
    changes = F.when(F.col("n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("n").alias("c")))).otherwise(
        F.array(F.struct(F.lit(False).alias("is_add"), (F.col("n") - 1).alias("c")),
                F.struct(F.lit(True).alias("is_add"), F.col("n").alias("c"))))
    return counted.select("seq", "sensor_id", F.inline(changes)).select(
        "seq", "sensor_id", "is_add", F.col("c").alias("reading_count"))
