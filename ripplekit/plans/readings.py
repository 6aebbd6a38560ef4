"""Sensor reports that depend on the readings before: freezing episodes and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.plans.sensors import readings, register_readings
from ripplekit.session import ship_package

RUNS = "sensor_id string, freezing boolean, start_ts timestamp, start_seq bigint, reading_count bigint, min_temp double"


class TemperatureRuns:
    """Table function over the ordered readings of a partition: its longest runs of
    adjacent readings that are all below the threshold, or all not below it."""

    def __init__(self):
        self.run = None

    def eval(self, reading: Row, threshold: float):
        freezing = reading["temperature"] < threshold
        if self.run and self.run[1] == freezing:
            self.run[4] += 1
            self.run[5] = min(self.run[5], reading["temperature"])
            return
        if self.run:
            yield tuple(self.run)
        self.run = [reading["sensor_id"], freezing, reading["ts"], reading["seq"], 1, reading["temperature"]]

    def terminate(self):
        if self.run:
            yield tuple(self.run)


def register_temperature_runs(spark: SparkSession, name: str = "temperature_runs") -> str:
    """Register ``name(TABLE(readings) PARTITION BY ... ORDER BY ..., threshold)`` for SQL queries."""
    ship_package(spark)
    spark.udtf.register(name, F.udtf(TemperatureRuns, returnType=RUNS))
    return name


def freezing_episodes(spark: SparkSession, data_dir: str, threshold: float = 32.0) -> DataFrame:
    """Each sensor's freezing episodes; a sensor without any has one row with count 0.

    The table function works on a sensor's hours one by one, so a busy sensor
    is spread over many tasks; runs that go on over the hour are joined after.
    """
    view, runs = register_readings(spark, data_dir), register_temperature_runs(spark)
    return spark.sql(f"""
        WITH pieces AS (
          SELECT * FROM {runs}(
            TABLE(SELECT sensor_id, ts, seq, temperature, date_trunc('HOUR', ts) AS hour FROM {view} WHERE temperature IS NOT NULL)
            PARTITION BY (sensor_id, hour) ORDER BY (ts, seq), CAST({threshold!r} AS DOUBLE))),
        marked AS (
          SELECT *, IF(freezing = lag(freezing) OVER (PARTITION BY sensor_id ORDER BY start_ts, start_seq), 0, 1) AS opens FROM pieces),
        numbered AS (
          SELECT *, sum(opens) OVER (PARTITION BY sensor_id ORDER BY start_ts, start_seq) AS run FROM marked),
        whole AS (
          SELECT sensor_id, run, first(freezing) AS freezing, min(start_ts) AS start_ts, sum(reading_count) AS reading_count,
                 min(min_temp) AS min_temp FROM numbered GROUP BY sensor_id, run),
        ended AS (SELECT *, lead(start_ts) OVER (PARTITION BY sensor_id ORDER BY run) AS end_ts FROM whole)
        SELECT s.sensor_id, start_ts, end_ts, coalesce(reading_count, 0) AS reading_count, min_temp
        FROM (SELECT DISTINCT sensor_id FROM {view}) s
        LEFT JOIN (SELECT * FROM ended WHERE freezing) e ON s.sensor_id = e.sensor_id""")


def sensor_outliers(spark: SparkSession, data_dir: str, span_s: int = 60, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Readings that differ from the mean of the same sensor's last ``span_s`` seconds by
    more than ``deviations`` standard deviations, where there are ``least`` readings at least.

    Time is cut into blocks, each with a copy of the readings just before it,
    so that a busy sensor is spread over many tasks.
    """
    block_us, span_us = 20 * span_s * 1_000_000, span_s * 1_000_000
    usable = readings(spark, data_dir).where("temperature IS NOT NULL AND NOT isnan(temperature)").where(F.abs("temperature") < float("inf"))
    timed = usable.select("seq", "sensor_id", "ts", "temperature", F.unix_micros("ts").alias("us"))
    own = F.floor(F.col("us") / F.lit(block_us))
    blocks = F.array_distinct(F.array(own, F.floor((F.col("us") + F.lit(span_us)) / F.lit(block_us))))
    dealt = timed.withColumns({"own": own, "block": F.explode(blocks)})
    before = Window.partitionBy("sensor_id", "block").orderBy("us").rangeBetween(-span_us, -1)
    told = dealt.select("*", F.count("*").over(before).alias("n"), F.avg("temperature").over(before).alias("expected_temp"),
                        F.stddev_samp("temperature").over(before).alias("spread"))
    return (told.where("own = block").where(F.col("n") >= least)
            .where(F.abs(F.col("temperature") - F.col("expected_temp")) > deviations * F.col("spread"))
            .select("seq", "sensor_id", "ts", "temperature", "expected_temp"))
