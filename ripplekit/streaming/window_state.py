"""Window counts with early reports, late corrections and a late output.

Each window of each key has its own state and timers, so a busy key is spread
over its windows. Rows are packed within the tasks that read them: a window
gets one packet from each, not every row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ripplekit.session import ship_package
from ripplekit.sources.lines import parse_keyed_lines
from ripplekit.streaming.runtime import new_run, rocksdb_state, run_until_caught_up, table_stream

STATE = "window"
STATE_SCHEMA = "next bigint, count bigint, reported boolean, joining array<bigint>"
REPORTS = ["key", "start_ms", "emit_ms", "row_count", "is_update"]
REPORT_SCHEMA = "key string, start_ms bigint, emit_ms bigint, row_count bigint, is_update boolean"


def due_reports(start: int, state: list, size: int, step: int, watermark: int | None) -> list[tuple[int, int]]:
    """(time, count) of each report that the watermark has passed (null: all that are left); moves ``state`` on.

    ``state`` holds the next report's time, the count so far, whether there
    was a report, and how many rows join the count at each report.
    """
    found = []
    while state[0] <= start + size and (watermark is None or state[0] <= watermark):
        state[1] += state[3][(state[0] - start) // step - 1]
        found.append((state[0], state[1]))
        state[0] += step
        state[2] = True
    return found


class WindowState(StatefulProcessor):
    """Counts one window, reports at every ``step`` and at its end, then corrects until ``lateness`` is over."""

    def __init__(self, size: int, step: int, lateness: int):
        self.size, self.step, self.lateness = size, step, lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(STATE, STATE_SCHEMA)

    def _load(self) -> list:
        if self.state.exists():
            *known, joining = self.state.get()
            return [*known, list(joining)]
        return [1 << 62, 0, False, [0] * (self.size // self.step)]

    def _save(self, start: int, state: list, watermark: int) -> None:
        end = start + self.size
        wake = state[0] if state[0] <= end else end + self.lateness
        if wake <= watermark:
            self.state.clear()
        else:
            self.state.update((*state[:3], state[3]))
            self.handle.registerTimer(wake)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        name, start = key[0], int(key[1])
        watermark, end = timerValues.getCurrentWatermarkInMs(), start + self.size
        if watermark and watermark >= end + self.lateness:
            for packets in rows:
                yield pd.DataFrame({"key": name, "start_ms": start, "emit_ms": None, "row_count": None, "is_update": None,
                                    "seqs": packets["seqs"], "times": packets["times"]})
            return
        state, found = self._load(), []
        if self.state.exists():  # what the watermark has passed was due before the new rows came
            found += [(name, start, *report, False) for report in due_reports(start, state, self.size, self.step, watermark or -1)]
        times = [int(t) // 1000 for packets in rows for packet in packets["times"] for t in packet]
        if state[0] > end and state[2]:  # reported whole already: each row corrects the count
            found += [(name, start, end, state[1] + n, True) for n in range(1, len(times) + 1)]
            state[1] += len(times)
        else:
            joins = [(t // self.step + 1) * self.step for t in times]
            if not state[2]:
                state[0] = min(state[0], *joins)
            for join in joins:  # after its own report, a row joins the next one
                state[3][(max(join, state[0]) - start) // self.step - 1] += 1
            found += [(name, start, *report, False) for report in due_reports(start, state, self.size, self.step, watermark or -1)]
        self._save(start, state, watermark)
        yield from self._reports(found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        start, watermark, state = int(key[1]), timerValues.getCurrentWatermarkInMs(), self._load()
        found = [(key[0], start, *report, False) for report in due_reports(start, state, self.size, self.step, watermark)]
        self._save(start, state, watermark)
        yield from self._reports(found)

    def _reports(self, found: list[tuple]) -> Iterator[pd.DataFrame]:
        if found:
            yield pd.DataFrame(found, columns=REPORTS).assign(seqs=None, times=None)

    def close(self) -> None:
        pass


def window_reports(spark: SparkSession, job: str, data_dir: str, size_ms: int, delay: str, step_ms: int | None = None,
                   lateness_ms: int = 0, checkpoint: str | None = None, output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Reports of all windows of the keyed lines, and the rows that came too late for theirs.

    Windows still open when the input ends are read from the checkpoint and
    reported as if the watermark had passed them.
    """
    ship_package(spark)
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    step = step_ms or size_ms

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            groups = rows.groupby(["key", "start_ms"], sort=False, dropna=False)
            yield groups.agg(seqs=("seq", list), times=("us", list)).reset_index()

    ms = F.unix_millis("ts")
    rows = (parse_keyed_lines(table_stream(spark, data_dir, "keyed_lines")).rows.withWatermark("ts", delay)
            # Time goes on as a number, or Spark would leave out rows behind the watermark.
            .select("key", (ms - F.pmod(ms, F.lit(size_ms))).alias("start_ms"), "seq", F.unix_micros("ts").alias("us")))
    packets = rows.mapInPandas(packed, "key string, start_ms bigint, seqs array<bigint>, times array<bigint>")
    counted = packets.groupBy("key", "start_ms").transformWithStateInPandas(
        statefulProcessor=WindowState(size_ms, step, lateness_ms), outputMode="Append", timeMode="EventTime",
        outputStructType=f"{REPORT_SCHEMA}, seqs array<bigint>, times array<bigint>")
    run = new_run(spark, job, checkpoint, output)
    reports, late = run.changelog("reports"), run.changelog("late")

    def sinks(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        reports.write(batch.where("seqs IS NULL").drop("seqs", "times"), batch_id)
        late.write(batch.where("seqs IS NOT NULL").select("key", "start_ms", F.inline(F.arrays_zip("seqs", "times"))), batch_id)
        batch.unpersist()

    with rocksdb_state(spark):
        run_until_caught_up(counted, run, sinks, mode="append")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for open_windows in batches:
            found = []
            for key, start, *state, joining in open_windows.itertuples(index=False):
                found += [(key, start, *report, False) for report in due_reports(start, [*state, list(joining)], size_ms, step, None)]
            yield pd.DataFrame(found, columns=REPORTS)

    waiting = spark.read.format("statestore").option("stateVarName", STATE).load(run.checkpoint).select(
        "key.key", "key.start_ms", "value.next", "value.count", "value.reported", "value.joining")
    return (reports.rows(spark).drop("batch_id").union(waiting.mapInPandas(finish, REPORT_SCHEMA)),
            late.rows(spark).select("key", "start_ms", F.col("seqs").alias("seq"), F.timestamp_micros("times").alias("ts")))


def _bounds(size_ms: int) -> list[F.Column]:
    return [F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(F.col("start_ms") + size_ms).alias("window_end")]


def late_event_routing_stream(spark: SparkSession, data_dir: str, size_ms: int = 10_000, delay: str = "0 seconds",
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Window counts per key emitted when the watermark passes the window end, and
    rows that arrive after their window has closed routed to a late output."""
    counts, late = window_reports(spark, "late_event_routing", data_dir, size_ms, delay, checkpoint=checkpoint, output=output)
    return counts.select(F.lit("count").alias("kind"), "key", *_bounds(size_ms), "row_count", F.lit(None).cast("bigint").alias("seq"),
                         F.lit(None).cast("timestamp").alias("ts")).union(
        late.select(F.lit("late").alias("kind"), "key", *_bounds(size_ms), F.lit(None).cast("bigint").alias("row_count"), "seq", "ts"))


def early_window_counts_stream(spark: SparkSession, data_dir: str, size_ms: int = 10_000, step_ms: int = 1_000,
                               delay: str = "0 seconds", checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Running counts of open windows at every whole step as the watermark passes it, then the final count."""
    counts, _ = window_reports(spark, "early_window_counts", data_dir, size_ms, delay, step_ms, checkpoint=checkpoint, output=output)
    return counts.select("key", *_bounds(size_ms), F.timestamp_millis("emit_ms").alias("emit_at"), "row_count",
                         (F.col("emit_ms") == F.col("start_ms") + size_ms).alias("is_final"))


def late_window_updates_stream(spark: SparkSession, data_dir: str, size_ms: int = 5_000, delay: str = "5 seconds",
                               lateness_ms: int = 5_000, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """A count when the watermark passes a window's end, then a corrected one
    (``is_update``) for each row that comes up to ``lateness_ms`` later."""
    counts, _ = window_reports(spark, "late_window_updates", data_dir, size_ms, delay, lateness_ms=lateness_ms,
                               checkpoint=checkpoint, output=output)
    return counts.select("key", *_bounds(size_ms), "row_count", "is_update")
