"""Order and payment-provider jobs: merged streams, window join, watermark
audit, order timeouts and payment reconciliation, and an hourly health report.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.time import epoch_millis, floor_div, from_millis
from ripplekit.operators.outputs import with_outputs
from ripplekit.operators.scan import Running, neighbours, running, with_chunks
from ripplekit.operators.state import scan_groups
from ripplekit.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "event_type", "ts", "seq"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_events")


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-side and provider-side events merged into one stream, duplicates kept."""
    return orders(spark, data_dir).select(*ORDER_COLUMNS).unionByName(payments(spark, data_dir).select(*ORDER_COLUMNS))


def _tagged(df: DataFrame, source: str) -> DataFrame:
    return df.select("order_id", F.lit(source).alias("source"), F.col("event_type").alias("detail"), "ts")


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A different mapping per input, merged; rows of the two inputs are never paired."""
    return _tagged(orders(spark, data_dir), "order").unionByName(_tagged(payments(spark, data_dir), "payment"))


def co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`co_map`, each order-side row emitted twice and each payment once."""
    doubled = _tagged(orders(spark, data_dir), "order").withColumn("_r", F.explode(F.array(F.lit(0), F.lit(1))))
    return doubled.drop("_r").unionByName(_tagged(payments(spark, data_dir), "payment"))


def window_join(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Every (order event, payment) pair of one order inside the same tumbling window."""
    o = orders(spark, data_dir).select("order_id", floor_div(epoch_millis("ts"), size_ms).alias("w"),
                                       F.col("event_type").alias("order_event_type"), F.col("ts").alias("order_ts"))
    p = payments(spark, data_dir).select("order_id", floor_div(epoch_millis("ts"), size_ms).alias("w"),
                                         F.col("event_type").alias("provider"), F.col("ts").alias("pay_ts"))
    return o.join(p, ["order_id", "w"]).select(
        "order_id", from_millis(F.col("w") * F.lit(size_ms)).alias("window_start"), "order_event_type", "order_ts",
        "provider", "pay_ts")


def watermark_audit(spark: SparkSession, data_dir: str, delay_ms: int = 1) -> DataFrame:
    """The watermark in force for each event of the two merged streams.

    Each source's watermark is the largest event time among its rows that
    arrived earlier (smaller ``seq``) minus ``delay_ms``; the merged stream's
    is the lower of the two, null until both sources have sent a row.
    """
    merged = (orders(spark, data_dir).select(F.lit("order").alias("source"), "seq", "ts")
              .unionByName(payments(spark, data_dir).select(F.lit("payment").alias("source"), "seq", "ts"))
              .withColumn("_o", F.when(F.col("source") == "order", F.unix_micros("ts")))
              .withColumn("_p", F.when(F.col("source") == "payment", F.unix_micros("ts"))))
    scanned = running(merged, [], ["seq"], [Running("max_o", "max", "_o", exclusive=True),
                                            Running("max_p", "max", "_p", exclusive=True)])
    wm = F.least(F.col("max_o"), F.col("max_p")) - F.lit(1000 * delay_ms)
    return scanned.select("source", "seq", "ts", F.when(F.col("max_o").isNotNull() & F.col("max_p").isNotNull(),
                                                         F.timestamp_micros(wm)).alias("watermark"))


def order_timeout(spark: SparkSession, data_dir: str, within_ms: int = 5_000,
                  outputs: str | None = None) -> DataFrame:
    """``create`` directly followed by ``pay`` within the limit is paid; a create with
    no next event within the limit times out at create + limit; a create directly
    followed by any other event within the limit gives nothing. ``outputs`` names
    a new folder that receives paid and timed-out orders as separate tables."""
    events = orders(spark, data_dir).select("order_id", "event_type", "ts", "seq")
    nxt = neighbours(events, ["order_id"], ["ts", "seq"], ["event_type", "ts"], nxt=1)
    creates = nxt.where(F.col("event_type") == "create")
    deadline = F.col("ts") + F.make_interval(secs=F.lit(within_ms / 1000))
    in_time = F.col("_next1").isNotNull() & (F.col("_next1.ts") < deadline)
    paid = in_time & (F.col("_next1.event_type") == "pay")
    found = creates.where(paid | ~in_time).select(
        "order_id", F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.col("ts").alias("create_ts"), F.when(paid, F.col("_next1.ts")).alias("pay_ts"),
        F.when(paid, F.col("_next1.ts")).otherwise(deadline).alias("emitted_at"))
    return with_outputs(found, "status", outputs)


RECONCILE_SCHEMA = ("status string, order_id string, order_ts timestamp, pay_ts timestamp, provider string, "
                    "emitted_at timestamp")


def _replay_reconcile(wait_us: int):
    """State machine of one order segment: one pending slot per side, never-cancelled timers."""

    def replay(key: tuple, pdf: pd.DataFrame) -> list[tuple]:
        out: list[tuple] = []
        slots = {0: None, 1: None}
        timers: deque = deque()
        oid = key[0]

        def flush(t):
            if slots[0] is not None:
                out.append(("order_only", oid, slots[0][0], None, None, t))
                slots[0] = None
            if slots[1] is not None:
                out.append(("pay_only", oid, None, slots[1][0], slots[1][1], t))
                slots[1] = None

        for at, side, provider in zip(pdf["at"].tolist(), pdf["side"].tolist(), pdf["provider"].tolist()):
            while timers and timers[0] < at:
                flush(timers.popleft())
            other = slots[1 - side]
            if other is not None:
                if side == 0:
                    out.append(("matched", oid, at, other[0], other[1], at))
                else:
                    out.append(("matched", oid, other[0], at, provider, at))
                slots[1 - side] = None
            else:
                slots[side] = (at, provider)
                timers.append(at + wait_us)
        while timers:
            flush(timers.popleft())
        return out

    return replay


def reconcile_payments(spark: SparkSession, data_dir: str, wait_ms: int = 5_000,
                       outputs: str | None = None) -> DataFrame:
    """Pair order-side payments with provider notifications per order id.

    Rows replay in (ts, order side first, seq) order with one pending slot per
    side; an arriving row matches the other side's pending row or waits
    ``wait_ms``. Any timer flushes whatever is pending as ``order_only`` or
    ``pay_only``. An order's history is cut wherever two consecutive rows are
    more than ``wait_ms`` apart (all timers have fired, nothing is pending),
    so a busy order id is replayed as many independent segments. ``outputs``
    names a new folder that receives matched and both kinds of unmatched rows
    as separate tables.
    """
    wait_us = 1000 * wait_ms
    o = orders(spark, data_dir).where(F.col("event_type") == "pay").select(
        "order_id", F.lit(0).alias("side"), "ts", "seq", F.lit(None).cast("string").alias("provider"))
    p = payments(spark, data_dir).select("order_id", F.lit(1).alias("side"), "ts", "seq",
                                         F.col("event_type").alias("provider"))
    rows = o.unionByName(p).withColumn("at", F.unix_micros("ts"))
    prev = neighbours(with_chunks(rows, "at"), ["order_id"], ["at", "side", "seq"], ["at"], prev=1)
    starts = prev.withColumn("_start", F.when(F.col("_prev1").isNull() | (F.col("at") - F.col("_prev1.at") > wait_us),
                                              1).otherwise(0))
    segmented = running(starts, ["order_id"], ["at", "side", "seq"], [Running("segment", "sum", "_start")])
    replayed = scan_groups(
        segmented.select("order_id", "segment", "at", "side", "seq", "provider"), ["order_id", "segment"],
        ["at", "side", "seq"], _replay_reconcile(wait_us),
        "status string, order_id string, order_us bigint, pay_us bigint, provider string, emitted_us bigint",
        ["status", "order_id", "order_us", "pay_us", "provider", "emitted_us"])
    found = replayed.select("status", "order_id", F.timestamp_micros("order_us").alias("order_ts"),
                            F.timestamp_micros("pay_us").alias("pay_ts"), "provider",
                            F.timestamp_micros("emitted_us").alias("emitted_at"))
    return with_outputs(found, "status", outputs)


def payment_health_report(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per hour of emission: paid and timed-out orders, matched and unmatched reconciliations."""
    statuses = (order_timeout(spark, data_dir).select("status", "emitted_at")
                .unionByName(reconcile_payments(spark, data_dir).select("status", "emitted_at")))
    names = {"paid": "paid", "timeout": "timeouts", "matched": "matched", "order_only": "order_only",
             "pay_only": "pay_only"}
    hourly = statuses.groupBy(floor_div(epoch_millis("emitted_at"), size_ms).alias("h")).agg(
        *[F.count(F.when(F.col("status") == s, 1)).alias(n) for s, n in names.items()])
    return hourly.select(from_millis(F.col("h") * F.lit(size_ms)).alias("window_start"), *names.values())
