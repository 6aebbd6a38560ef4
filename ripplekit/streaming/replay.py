"""Watermark-gated per-key replay for continuous pattern and timer jobs.

Rows wait beside the checkpoint until the stream's event-time watermark
(largest event time seen minus a delay) passes them; then they are handed, in
(time, seq) order, to a small state machine per key together with any
deadlines it set. Spark deals the rows out by key and sorts them, so a task
holds one key's machine and never a key's rows. A row that was behind the
watermark when it was read is left out and reported on a ``late`` output. At
the end of the available input, the rows and machines left are finished as if
every pending timer fired.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ripplekit.functions.time import interval_micros
from ripplekit.session import ship_package
from ripplekit.streaming.runtime import Changelog, TimedRows, new_run, run_until_caught_up, table_stream


class Machine:
    """A per-key state machine over released rows (dicts with ``us``, ``seq`` and fields)."""

    result_columns: list[str] = []
    tie_fields: list[str] = []   # ordering between time and seq at equal times

    def start(self) -> dict:
        return {}

    def step(self, key: tuple, state: dict, row: dict) -> list[tuple]:
        raise NotImplementedError

    def due(self, key: tuple, state: dict, watermark: int | None) -> list[tuple]:
        """Outputs of deadlines the watermark has passed (``None``: end of input)."""
        return []

    def deadlines(self, state: dict) -> list[int]:
        return []


def advance(released: DataFrame, machines: DataFrame | None, machine: Machine, keys: list[str], result_schema: str,
            watermark: int | None) -> DataFrame:
    """Hand released rows to the machines of their keys, and fire the deadlines that the watermark has passed.

    ``machines`` holds each key's machine as JSON in ``doc``. Returns results,
    and a row with ``doc`` and the key (``for_<key>``) for each machine that has
    something to remember. ``watermark=None`` is the end of the input.
    """
    rows = released.withColumn("doc", F.lit(None).cast("string"))
    if machines is not None:
        rows = machines.unionByName(rows, allowMissingColumns=True)
    schema = StructType.fromDDL(result_schema)
    for key in keys:
        schema = schema.add(f"for_{key}", released.schema[key].dataType)
    schema = schema.add("doc", "string")
    arrow, blank = to_arrow_schema(schema), (None,) * len(machine.result_columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> None:
            out.extend((*r, *no_key) for r in machine.due(key, state, watermark))
            if watermark is not None and state != machine.start():
                out.append((*blank, *key, json.dumps(state)))

        key, state, no_key, out = None, None, (None,) * (len(keys) + 1), []
        for batch in batches:
            for row in batch.to_pylist():
                own = tuple([row[k] for k in keys])
                if own != key:
                    if key is not None:
                        close()
                    key, state = own, machine.start()
                if row["doc"] is not None:
                    state = json.loads(row["doc"])
                    continue
                for r in machine.due(key, state, row["us"]):
                    out.append((*r, *no_key))
                for r in machine.step(key, state, row):
                    out.append((*r, *no_key))
            yield from table(out)
            out.clear()
        if key is not None:
            close()
            yield from table(out)

    def table(out: list[tuple]) -> Iterator[pa.RecordBatch]:
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    # A key's machine comes before its rows.
    arranged = rows.repartition(*keys).sortWithinPartitions(*keys, F.col("doc").isNull(), "us", *machine.tie_fields, "seq")
    return arranged.mapInArrow(run, schema)


def run_gated(spark: SparkSession, job: str, stream: DataFrame, keys: list[str], fields: list[str],
              machine: Machine, result_schema: str, delay: str, checkpoint: str | None,
              output: str | None, trigger: dict | None = None, timeout_s: float | None = None,
              statuses: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Run the replay to the end of the available input; return (final results, late rows).

    Results go to the changelog ``results``, or where ``statuses`` are given to
    one changelog for each value of their ``status`` column.
    """
    ship_package(spark)
    delay_us = interval_micros(spark, delay)
    run = new_run(spark, job, checkpoint, output)
    late = run.changelog("late")
    results = {run.changelog(s): F.col("status") == s for s in statuses} or {run.changelog("results"): F.lit(True)}
    waiting, machines = TimedRows(spark, run, "waiting", "us"), Changelog(run.checkpoint, "machines")

    def watermark(largest: int | None) -> int | None:
        return None if largest is None else largest // 1_000 * 1_000 - delay_us

    def released(batch_id: int, since: int | None, until: int | None) -> DataFrame:
        rows = waiting.rows(batch_id)
        rows = rows if since is None else rows.where(F.col("us") >= since)
        return rows if until is None else rows.where(F.col("us") < until)

    def sinks(batch: DataFrame, batch_id: int) -> None:
        before, now = map(watermark, waiting.add(batch, batch_id, delay_us + 1_000))
        behind = F.lit(False) if before is None else F.col("us") < before
        row = F.struct("us", "seq", *fields, F.array(*keys).alias("key"))
        late.write(waiting.log.batch(spark, batch_id).where(behind).select(
            F.to_json(row, {"ignoreNullFields": "false"}).alias("late_row")), batch_id)
        known = machines.batch(spark, batch_id - 1) if batch_id else None
        # Without any row so far, there is no watermark and nothing to release.
        moved = advance(released(batch_id, before, now), known, machine, keys, result_schema, -(1 << 63) if now is None else now).persist()
        for log, own in results.items():
            log.write(moved.where("doc IS NULL").where(own).select(*machine.result_columns), batch_id)
        machines.write(moved.where("doc IS NOT NULL").select(*[F.col(f"for_{k}").alias(k) for k in keys], "doc"), batch_id)
        moved.unpersist()

    rows = stream.select(*keys, F.unix_micros("ts").alias("us"), "seq", *fields)
    run_until_caught_up(rows, run, sinks, mode="append", timeout_s=timeout_s, trigger=trigger)
    last, largest = waiting.end()
    final = advance(released(last, watermark(largest), None), machines.batch(spark, last), machine, keys, result_schema, None)
    final = final.select(*machine.result_columns)
    for log in results:
        final = final.unionByName(log.rows(spark).drop("batch_id"))
    return final, late.rows(spark).drop("batch_id")


class FailureBursts(Machine):
    """Three adjacent events fail / *fail / fail within a span."""

    result_columns = ["user_id", "first_us", "last_us", "ip1", "ip2", "ip3"]

    def __init__(self, within_ms: int = 10_000):
        self.within_us = within_ms * 1_000

    def start(self):
        return {"last": []}

    def step(self, key, state, row):
        prev = state["last"]
        out = []
        if len(prev) == 2:
            e1, e2 = prev
            if (e1["event_type"] == "fail" and (e2["event_type"] or "").endswith("fail") and e2["event_type"] is not None
                    and row["event_type"] == "fail" and row["us"] - e1["us"] < self.within_us):
                out.append((key[0], e1["us"], row["us"], e1["ip"], e2["ip"], row["ip"]))
        state["last"] = (prev + [{"event_type": row["event_type"], "ip": row["ip"], "us": row["us"]}])[-2:]
        return out


class OrderTimeouts(Machine):
    """A create followed by pay within the limit is paid; no next event within it is a timeout."""

    result_columns = ["order_id", "status", "create_us", "pay_us", "emitted_us"]

    def __init__(self, within_ms: int = 5_000):
        self.within_us = within_ms * 1_000

    def start(self):
        return {"create": None}

    def step(self, key, state, row):
        out = []
        c = state["create"]
        if c is not None:
            if row["us"] < c + self.within_us:
                if row["event_type"] == "pay":
                    out.append((key[0], "paid", c, row["us"], row["us"]))
            else:
                out.append((key[0], "timeout", c, None, c + self.within_us))
            state["create"] = None
        if row["event_type"] == "create":
            state["create"] = row["us"]
        return out

    def due(self, key, state, watermark):
        c = state["create"]
        if c is not None and (watermark is None or watermark >= c + self.within_us):
            state["create"] = None
            return [(key[0], "timeout", c, None, c + self.within_us)]
        return []

    def deadlines(self, state):
        return [state["create"] + self.within_us - 1] if state["create"] is not None else []


class RisingAlerts(Machine):
    """A rise sets a timer unless one is pending; a fall cancels it; a timer alerts."""

    result_columns = ["sensor_id", "alert_us", "temperature"]

    def __init__(self, wait_ms: int = 1_000):
        self.wait_us = wait_ms * 1_000

    def start(self):
        return {"last": None, "timer": None}

    def step(self, key, state, row):
        t = row["temperature"]
        if t is None or t != t:
            return []
        last = state["last"]
        if last is None or t < last:
            state["timer"] = None
        elif t > last and state["timer"] is None:
            state["timer"] = row["us"] + self.wait_us
        state["last"] = t
        return []

    def due(self, key, state, watermark):
        timer = state["timer"]
        if timer is not None and (watermark is None or timer < watermark):
            state["timer"] = None
            return [(key[0], timer, state["last"])]
        return []

    def deadlines(self, state):
        return [state["timer"]] if state["timer"] is not None else []


def consecutive_failures_stream(spark: SparkSession, data_dir: str, delay: str = "1 hour",
                                checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Failed-login bursts as a continuous pattern job; late rows go to their own output."""
    stream = table_stream(spark, data_dir, "login_events")
    final, _ = run_gated(spark, "consecutive_failures", stream, ["user_id"], ["event_type", "ip"],
                         FailureBursts(), "user_id string, first_us bigint, last_us bigint, ip1 string, "
                                          "ip2 string, ip3 string", delay, checkpoint, output)
    return final.select("user_id", F.timestamp_micros("first_us").alias("first_ts"),
                        F.timestamp_micros("last_us").alias("last_ts"), "ip1", "ip2", "ip3")


def order_timeout_stream(spark: SparkSession, data_dir: str, delay: str = "1 hour",
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Order payment timeouts as a continuous pattern job; paid orders, timeouts and late rows have outputs of their own."""
    stream = table_stream(spark, data_dir, "order_events")
    final, _ = run_gated(spark, "order_timeout", stream, ["order_id"], ["event_type"], OrderTimeouts(),
                         "order_id string, status string, create_us bigint, pay_us bigint, emitted_us bigint",
                         delay, checkpoint, output, statuses=("paid", "timeout"))
    return final.select("order_id", "status", F.timestamp_micros("create_us").alias("create_ts"),
                        F.timestamp_micros("pay_us").alias("pay_ts"),
                        F.timestamp_micros("emitted_us").alias("emitted_at"))


def rising_value_alert_stream(spark: SparkSession, data_dir: str, delay: str = "1 hour",
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Rising-temperature alerts with per-sensor state and timers; late readings reported apart."""
    stream = table_stream(spark, data_dir, "sensor_readings").where(F.col("temperature").isNotNull())
    final, _ = run_gated(spark, "rising_value_alert", stream, ["sensor_id"], ["temperature"], RisingAlerts(),
                         "sensor_id string, alert_us bigint, temperature double", delay, checkpoint, output)
    return final.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"), "temperature")


class Reconciliation(Machine):
    """One pending slot per side; an arriving row matches the other side or waits;
    timers (never cancelled) flush whatever is pending."""

    result_columns = ["status", "order_id", "order_us", "pay_us", "provider", "emitted_us"]
    tie_fields = ["side"]

    def __init__(self, wait_ms: int = 5_000):
        self.wait_us = wait_ms * 1_000

    def start(self):
        return {"slots": [None, None], "timers": []}

    def _flush(self, key, state, t):
        out = []
        order, pay = state["slots"]
        if order is not None:
            out.append(("order_only", key[0], order[0], None, None, t))
        if pay is not None:
            out.append(("pay_only", key[0], None, pay[0], pay[1], t))
        state["slots"] = [None, None]
        return out

    def step(self, key, state, row):
        side = int(row["side"])
        other = state["slots"][1 - side]
        if other is not None:
            state["slots"][1 - side] = None
            if side == 0:
                return [("matched", key[0], row["us"], other[0], other[1], row["us"])]
            return [("matched", key[0], other[0], row["us"], row["provider"], row["us"])]
        state["slots"][side] = [row["us"], row["provider"]]
        state["timers"].append(row["us"] + self.wait_us)
        return []

    def due(self, key, state, watermark):
        out = []
        while state["timers"] and (watermark is None or state["timers"][0] < watermark):
            out += self._flush(key, state, state["timers"].pop(0))
        return out

    def deadlines(self, state):
        return state["timers"][:1]


class GateControl(Machine):
    """Opens from commands, closes from their timers; readings pass while open."""

    result_columns = ["sensor_id", "ts_us", "temperature", "seq", "arrived_us"]
    tie_fields = ["rank"]

    def start(self):
        return {"open": False, "closes": []}

    def step(self, key, state, row):
        if row["rank"] == 0:
            state["open"] = True
            state["closes"] = sorted(state["closes"] + [row["us"] + max(int(row["duration_ms"]), 0) * 1_000])
            return []
        if state["open"]:
            return [(key[0], row["ts_us"], row["temperature"], row["seq"], row["us"])]
        return []

    def due(self, key, state, watermark):
        while state["closes"] and (watermark is None or state["closes"][0] < watermark):
            state["closes"].pop(0)
            state["open"] = False
        return []

    def deadlines(self, state):
        return state["closes"][:1]


def reconcile_payments_stream(spark: SparkSession, data_dir: str, wait_ms: int = 5_000, delay: str = "1 hour",
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Payment reconciliation over the two event streams with per-order state and timers;
    matched and both kinds of unmatched events have outputs of their own."""
    orders = table_stream(spark, data_dir, "order_events").where(F.col("event_type") == "pay").select(
        "order_id", "ts", "seq", F.lit(0).alias("side"), F.lit(None).cast("string").alias("provider"))
    pays = table_stream(spark, data_dir, "pay_events").select(
        "order_id", "ts", "seq", F.lit(1).alias("side"), F.col("event_type").alias("provider"))
    final, _ = run_gated(spark, "reconcile_payments", orders.unionByName(pays), ["order_id"], ["side", "provider"],
                         Reconciliation(wait_ms), "status string, order_id string, order_us bigint, pay_us bigint, "
                                                  "provider string, emitted_us bigint", delay, checkpoint, output,
                         statuses=("matched", "order_only", "pay_only"))
    return final.select("status", "order_id", F.timestamp_micros("order_us").alias("order_ts"),
                        F.timestamp_micros("pay_us").alias("pay_ts"), "provider",
                        F.timestamp_micros("emitted_us").alias("emitted_at"))


def control_gate_stream(spark: SparkSession, data_dir: str, delay: str = "1 hour",
                        checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Gate control over readings (arrival time) and commands (their time) per sensor."""
    readings = table_stream(spark, data_dir, "sensor_readings").select(
        "sensor_id", F.col("arrived_at").alias("ts"), "seq", F.lit(1).alias("rank"),
        F.lit(None).cast("bigint").alias("duration_ms"), "temperature", F.unix_micros("ts").alias("ts_us"))
    controls = table_stream(spark, data_dir, "gate_controls").where(F.col("duration_ms").isNotNull()).select(
        "sensor_id", "ts", "seq", F.lit(0).alias("rank"), "duration_ms", F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("bigint").alias("ts_us"))
    final, _ = run_gated(spark, "control_gate", readings.unionByName(controls), ["sensor_id"],
                         ["rank", "duration_ms", "temperature", "ts_us"], GateControl(),
                         "sensor_id string, ts_us bigint, temperature double, seq bigint, arrived_us bigint",
                         delay, checkpoint, output)
    return final.select("sensor_id", F.timestamp_micros("ts_us").alias("ts"), "temperature", "seq",
                        F.timestamp_micros("arrived_us").alias("arrived_at"))


class PeriodicCounts(Machine):
    """All-time reading count reported ``delay`` after the first unreported reading."""

    result_columns = ["sensor_id", "report_us", "reading_count"]

    def __init__(self, delay_ms: int = 10_000):
        self.delay_us = delay_ms * 1_000

    def start(self):
        return {"count": 0, "timer": None}

    def step(self, key, state, row):
        state["count"] += 1
        if state["timer"] is None:
            state["timer"] = row["us"] + self.delay_us
        return []

    def due(self, key, state, watermark):
        timer = state["timer"]
        if timer is not None and (watermark is None or timer < watermark):
            state["timer"] = None
            return [(key[0], timer, state["count"])]
        return []

    def deadlines(self, state):
        return [state["timer"]] if state["timer"] is not None else []


def periodic_running_count_stream(spark: SparkSession, data_dir: str, delay_ms: int = 10_000,
                                  watermark_delay: str = "1 hour", checkpoint: str | None = None,
                                  output: str | None = None, trigger: dict | None = None,
                                  timeout_s: float | None = None) -> DataFrame:
    """Periodic all-time counts per sensor on arrival time. Every micro-batch
    commits its state to the checkpoint; a live job runs with
    ``trigger={"processingTime": "1 second"}`` (one checkpoint per second), the
    default processes what is available and stops. A stopped job resumes from
    its checkpoint with the output of an uninterrupted run. The count never
    resets, so it stays in state for every sensor that has reported."""
    readings = table_stream(spark, data_dir, "sensor_readings").select(
        "sensor_id", F.col("arrived_at").alias("ts"), "seq")
    final, _ = run_gated(spark, "periodic_running_count", readings, ["sensor_id"], [], PeriodicCounts(delay_ms),
                         "sensor_id string, report_us bigint, reading_count bigint", watermark_delay, checkpoint,
                         output, trigger, timeout_s)
    return final.select("sensor_id", F.timestamp_micros("report_us").alias("report_at"), "reading_count")
