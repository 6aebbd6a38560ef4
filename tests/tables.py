"""Tiny tables written by tests into a fresh folder, with the same names and
schemas as the job inputs, so a whole job can run on hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 5, 6, tzinfo=UTC)

SCHEMAS = {
    "behaviour_lines": [("seq", pa.int64()), ("value", pa.string())],
    "access_lines": [("seq", pa.int64()), ("value", pa.string())],
    "keyed_lines": [("seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())],
    "word_lines": [("seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())],
    "sensor_readings": [("sensor_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
                        ("temperature", pa.float64()), ("seq", pa.int64()),
                        ("arrived_at", pa.timestamp("us", tz="UTC"))],
    "gate_controls": [("sensor_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
                      ("duration_ms", pa.int64()), ("seq", pa.int64())],
    "login_events": [("user_id", pa.string()), ("event_type", pa.string()), ("ip", pa.string()),
                     ("ts", pa.timestamp("us", tz="UTC")), ("seq", pa.int64())],
    "order_events": [("order_id", pa.string()), ("event_type", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
                     ("seq", pa.int64())],
    "pay_events": [("order_id", pa.string()), ("event_type", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
                   ("seq", pa.int64())],
    "marketing_events": [("user_id", pa.string()), ("behaviour", pa.string()), ("channel", pa.string()),
                         ("ts", pa.timestamp("us", tz="UTC"))],
}


def at(ms: int) -> dt.datetime:
    """A time ``ms`` milliseconds after the start of the test day."""
    return BASE + dt.timedelta(milliseconds=ms)


def base_ms() -> int:
    return int(BASE.timestamp() * 1000)


def write_tables(**tables: list[tuple]) -> str:
    """Write each ``name=[rows]`` as ``<folder>/<name>.parquet``; return the folder.

    Tables not given are written empty, so any job can run.
    """
    folder = tempfile.mkdtemp(prefix="ripplekit-test-")
    for name, fields in SCHEMAS.items():
        rows = tables.get(name, [])
        schema = pa.schema(fields)
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        table = pa.table({f[0]: pa.array(list(c), type=f[1]) for f, c in zip(fields, cols)}, schema=schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
