"""Timer-driven sensor jobs: rising-temperature alerts, gate control by
command, periodic running counts. Timers here are replayed exactly: a timer
at ``T`` runs after every row with time ``<= T``, and pending timers run at
the end of input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.operators.scan import CHUNK, Running, neighbours, running, with_chunks
from ripplekit.operators.state import scan_groups
from ripplekit.sources.tables import read_table, written

# Order of what happens to a gate at the same time, and a duration that never ends.
OPENS, READS, CLOSES = 0, 1, 2
LONGEST_MS = 10**15
# The same for periodic reports, and how many delays a block of time lasts.
PENDING, REPORTS = 0, 2
BLOCK_DELAYS = 100


def control_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive while their sensor's gate is open (commands on processing time).

    A control with a duration opens the gate at its time and sets a timer
    that closes it, whatever other controls came between; a negative duration
    closes it at once. So a gate is open if its last event before a reading is
    an opening. At equal times openings come first and closings last. Events
    and readings are scanned in one order, in microseconds.
    """
    at = F.unix_micros("ts")
    lasts = F.least(F.greatest(F.col("duration_ms"), F.lit(0)), F.lit(LONGEST_MS)) * 1000
    events = (read_table(spark, data_dir, "gate_controls").where("duration_ms IS NOT NULL")
              .select("sensor_id", F.inline(F.array(F.struct(at.alias("at"), F.lit(OPENS).alias("step")),
                                                    F.struct((at + lasts).alias("at"), F.lit(CLOSES).alias("step"))))))
    readings = read_table(spark, data_dir, "sensor_readings")
    rows = (readings.withColumns({"at": F.unix_micros("arrived_at"), "step": F.lit(READS)})
            .unionByName(events, allowMissingColumns=True)
            # Grows with the order, so the last event so far has the largest one.
            .withColumn("event", F.when(F.col("step") != READS, F.col("at") * 4 + F.col("step"))))
    scanned = running(rows, ["sensor_id"], ["at", "step"], [Running("last_event", "max", "event")])
    return (scanned.where((F.col("step") == READS) & (F.pmod("last_event", F.lit(4)) == OPENS))
            .select("sensor_id", "ts", "temperature", "seq", "arrived_at"))


def _block(delay_us: int) -> Column:
    """The start of the block of time that ``at`` lies in."""
    return F.col("at") - F.pmod("at", F.lit(max(BLOCK_DELAYS * delay_us, 1_000_000)))


def _block_exits(delay_us: int):
    """Which timer a block of time ends with, by the first reading after the one it starts with."""
    def exits(key, g):
        at = g["at"].to_numpy()
        after = np.searchsorted(at, at + delay_us, side="right")
        last = np.where(after < len(at), after, np.arange(len(at)))
        while (last != last[last]).any():
            last = last[last]
        # A timer from before the block runs within the first ``delay_us`` of it.
        firsts = at[:np.searchsorted(at, key[-1] + delay_us, side="right") + 1]
        timers = at[last[:len(firsts)]] + delay_us
        kept = np.flatnonzero(np.append(timers[1:] != timers[:-1], True))
        return [(*key, int(firsts[i]), int(timers[i])) for i in kept]
    return exits


def _block_starts(key, g):
    """The timer pending at the start of each block of a key, where there is one."""
    blocks, firsts, timers = (g[c].to_numpy() for c in (CHUNK, "at", "timer"))
    out, pending = [], blocks[0] - 1
    starts = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1))
    for start, end in zip(starts, [*starts[1:], len(blocks)]):
        if pending >= blocks[start]:
            out.append((*key, int(blocks[start]), int(pending)))
        i = start + np.searchsorted(firsts[start:end], pending, side="right")
        if i < end:
            pending = timers[i]
    return out


def _block_timers(keys: list[str], delay_us: int):
    """All timers that the readings of many blocks set, after the one pending at a block's start.

    Each step of the loop finds the next timer of every block at once.
    """
    def timers(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf.groupby([*keys, CHUNK], sort=False, dropna=False).ngroup().to_numpy()
        since = (pdf["at"] - pdf[CHUNK]).to_numpy()
        reads = (pdf["step"] == READS).to_numpy()
        # One ascending line of time, on which blocks can't reach each other.
        apart = int(since.max()) + 2 * delay_us + 1
        owner, line = group[reads], (group * apart + since)[reads]
        starts = np.arange(group[-1] + 1) * apart - 1
        starts[group[~reads]] = (group * apart + since)[~reads]
        current, setters = np.arange(len(starts)), []
        while len(current):
            first = np.searchsorted(line, starts, side="right")
            own = first < len(line)
            own[own] = owner[first[own]] == current[own]
            current, first = current[own], first[own]
            setters.append(first)
            starts = line[first] + delay_us
        found = pdf[reads].iloc[np.concatenate(setters)]
        return found.assign(at=found["at"] + delay_us)
    return timers


def _timers(times: DataFrame, keys: list[str], delay_us: int) -> DataFrame:
    """``keys`` and ``at`` of all timers, if a reading sets one ``delay_us`` ahead unless one is pending.

    Whether a reading sets a timer depends on all timers before it. So that a
    busy key is spread over many tasks, time is cut into blocks: each first
    tells which timer it ends with for every one it may start with, these few
    rows are chained per key, and then each block sets its own timers. Keys
    within one block need only the last step. ``times`` has ``keys``, the
    block as ``CHUNK``, ``at`` without repeats, and ``step``.
    """
    types = {f.name: f.dataType.simpleString() for f in times.schema}
    named = ", ".join(f"{k} {types[k]}" for k in keys)
    long = times.groupBy(*keys).agg(F.min(CHUNK).alias("first"), F.max(CHUNK).alias("last")).where("first < last").select(*keys)
    exits = scan_groups(times.join(long, keys, "left_semi"), [*keys, CHUNK], ["at"], _block_exits(delay_us),
                        f"{named}, {CHUNK} bigint, at bigint, timer bigint", [*keys, CHUNK, "at", "timer"])
    starts = scan_groups(exits, keys, [CHUNK, "at"], _block_starts, f"{named}, {CHUNK} bigint, at bigint", [*keys, CHUNK, "at"])
    return scan_groups(times.unionByName(starts.withColumn("step", F.lit(PENDING))), [*keys, CHUNK], ["step", "at"], None,
                       f"{named}, at bigint", [*keys, "at"], batch_fn=_block_timers(keys, delay_us))


def rising_value_alert(spark: SparkSession, data_dir: str, wait_ms: int = 1_000) -> DataFrame:
    """Alert when a sensor's temperature rises and no fall follows within ``wait_ms``.

    Per sensor in (ts, seq) order: a fall (or the first reading) cancels the
    timer; a rise sets one at ``ts + wait`` unless one is pending; a timer
    that fires alerts with the last temperature. Falls reset all state, so
    the readings between two falls form a *run* with timers of its own. A
    run's last temperature is its highest so far. Runs are found with a
    chunked lag and running count; one that never ends is cut into blocks of
    time like any other.
    """
    wait_us = 1000 * wait_ms
    run = ["sensor_id", "run"]
    rows = (read_table(spark, data_dir, "sensor_readings").where(F.col("temperature").isNotNull())
            .select("sensor_id", "seq", "temperature", F.unix_micros("ts").alias("at")))
    prev = neighbours(with_chunks(rows, "at"), ["sensor_id"], ["at", "seq"], ["temperature"], prev=1)
    marked = prev.select("*", (F.col("_prev1").isNull() | (F.col("temperature") < F.col("_prev1.temperature")))
                         .cast("int").alias("reset"),
                         F.coalesce(F.col("temperature") > F.col("_prev1.temperature"), F.lit(False)).alias("rise"))
    runs = written(running(marked.drop("_prev1"), ["sensor_id"], ["at", "seq"], [Running("run", "sum", "reset")])
                   .where("rise OR reset = 1").select(*run, "at", "temperature", "rise"), "runs")
    ends = runs.where("NOT rise").select("sensor_id", (F.col("run") - 1).alias("run"), F.col("at").alias("end_at"))
    block = _block(wait_us)
    rises = runs.where("rise").groupBy(*run, "at").agg(F.max("temperature").alias("highest")).select(
        *run, block.alias(CHUNK), "at", F.lit(READS).alias("step"), "highest")
    timers = _timers(rises.drop("highest"), run, wait_us)
    fired = timers.join(ends, run, "left").where("end_at IS NULL OR end_at > at").select(
        *run, block.alias(CHUNK), "at", F.lit(REPORTS).alias("step"), F.lit(None).cast("double").alias("highest"))
    # At equal times, a timer runs after the readings.
    last = running(rises.unionByName(fired), run, ["at", "step"], [Running("temperature", "max", "highest")])
    return last.where(F.col("step") == REPORTS).select("sensor_id", F.timestamp_micros("at").alias("alert_ts"), "temperature")


def periodic_running_count(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Each sensor's all-time reading count, reported ``delay_ms`` after its first
    unreported reading (processing time ``arrived_at``).

    The counts come from a running sum over the same blocks of time as the timers.
    """
    delay_us = 1000 * delay_ms
    block = _block(delay_us)
    readings = (read_table(spark, data_dir, "sensor_readings").where("arrived_at IS NOT NULL")
                .groupBy("sensor_id", F.unix_micros("arrived_at").alias("at")).agg(F.count("*").alias("readings"))
                .select("sensor_id", block.alias(CHUNK), "at", F.lit(READS).alias("step"), "readings"))
    timers = _timers(readings.drop("readings"), ["sensor_id"], delay_us)
    # At equal times, a timer runs after the readings.
    reports = timers.select("sensor_id", block.alias(CHUNK), "at", F.lit(REPORTS).alias("step"), F.lit(0).alias("readings"))
    counted = running(readings.unionByName(reports), ["sensor_id"], ["at", "step"], [Running("reading_count", "sum", "readings")])
    return (counted.where(F.col("step") == REPORTS)
            .select("sensor_id", F.timestamp_micros("at").alias("report_at"), "reading_count"))
