"""Jobs with state and timers of their own for each key.

Rows are packed within the tasks that read them, so that a busy sensor sends
a few packets to its state instead of every reading.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ripplekit.operators.scan import Running, running
from ripplekit.plans.sensors import count_changes
from ripplekit.session import ship_package
from ripplekit.streaming.runtime import clock_ticks, new_run, run_until_caught_up, run_until_idle, rocksdb_state, table_stream


def _with_state(rows: DataFrame, keys: list[str], processor: StatefulProcessor, schema: str, time_mode: str) -> DataFrame:
    ship_package(rows.sparkSession)
    # A helper process of the driver also loads the processor but sees no shipped files, so the class travels by value.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode=time_mode)


class CountBefore(StatefulProcessor):
    """Passes packets on, each with the number of rows that its key had before this micro-batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = int(self.count.get()[0]) if self.count.exists() else 0
        count = before
        for packets in rows:
            count += int(packets["seqs"].map(len).sum())
            yield pd.DataFrame({"sensor_id": key[0], "before": before, "seqs": packets["seqs"]})
        self.count.update((count,))

    def close(self) -> None:
        pass


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.groupby("sensor_id", sort=False)["seq"].agg(list).rename("seqs").reset_index()


def retract_changelog_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                             output: str | None = None) -> DataFrame:
    """Running count per sensor as a changelog: each old count is taken back, then the new one added.

    Readings count in the order of micro-batches, within one by ``seq``. The
    state holds one number for each sensor; the readings of a micro-batch are
    numbered by a distributed scan. Returns all changes over all runs.
    """
    packets = table_stream(spark, data_dir, "sensor_readings").select("sensor_id", "seq").mapInPandas(
        _packed, "sensor_id string, seqs array<bigint>")
    counted = _with_state(packets, ["sensor_id"], CountBefore(), "sensor_id string, before bigint, seqs array<bigint>", "None")
    run = new_run(spark, "retract_changelog", checkpoint, output)
    log = run.changelog("changes")

    def sinks(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        numbered = running(batch.select("sensor_id", "before", F.explode("seqs").alias("seq")), ["sensor_id"], ["seq"],
                           [Running("place", "count")])
        log.write(count_changes(numbered.select("seq", "sensor_id", (F.col("before") + F.col("place")).alias("n"))), batch_id)
        batch.unpersist()

    with rocksdb_state(spark):
        run_until_caught_up(counted, run, sinks, mode="append")
    return log.rows(spark).drop("batch_id")


class Notices(StatefulProcessor):
    """Counts the rows that arrive for a key, and reports them a while later by the clock."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", "at bigint", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        count = sum(int(packets["n"].sum()) for packets in rows)
        if self.pending.containsKey((at,)):
            count += int(self.pending.getValue((at,))[0])
        self.pending.updateValue((at,), (count,))
        self.handle.registerTimer(at)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        count = int(self.pending.getValue((at,))[0])
        self.pending.removeKey((at,))
        yield pd.DataFrame({"sensor_id": [key[0]], "notice_ms": [at], "sent_ms": [timerValues.getCurrentProcessingTimeInMs()],
                            "reading_count": [count]})

    def close(self) -> None:
        pass


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.groupby("sensor_id", sort=False).size().rename("n").reset_index()


def arrival_time_followups_stream(spark: SparkSession, data_dir: str, delay_ms: int = 2_000, interval: str = "1 second",
                                  checkpoint: str | None = None, output: str | None = None,
                                  timeout_s: float | None = None) -> DataFrame:
    """A notice ``delay_ms`` after each reading is handled, by the job's own clock.

    Readings of a sensor that are handled at the same time share a notice.
    The clock is looked at every ``interval``, whether readings arrive or not.
    The job ends when all readings have been read and all notices sent. After
    ``timeout_s`` it stops with a ``TimeoutError``; pending notices are then
    sent by the next run on this checkpoint.
    """
    sizes = table_stream(spark, data_dir, "sensor_readings").select("sensor_id").mapInPandas(_sizes, "sensor_id string, n bigint")
    notices = _with_state(clock_ticks(sizes), ["sensor_id"], Notices(delay_ms),
                          "sensor_id string, notice_ms bigint, sent_ms bigint, reading_count bigint", "ProcessingTime")
    run = new_run(spark, "arrival_time_followups", checkpoint, output)
    log = run.changelog("notices")
    with rocksdb_state(spark):
        run_until_idle(notices, run, log.write, interval, timeout_s)
    return log.rows(spark).select("sensor_id", F.timestamp_millis("notice_ms").alias("notice_at"),
                                  F.timestamp_millis("sent_ms").alias("sent_at"), "reading_count")
