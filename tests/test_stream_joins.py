"""Continuous joins against the batch jobs, with late rows, restarts and state that shrinks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ripplekit.plans import marketing, payments
from ripplekit.streaming import joins
from ripplekit.streaming.runtime import new_run, run_until_caught_up, table_stream
from tests.oracle import compare
from tests.tables import SCHEMAS, at, write_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def add_file(folder, name, number, events):
    """One more file of a table that grows; files are read in the order of their times."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    path = f"{folder}/{name}.parquet/part-{number}.parquet"
    fields = SCHEMAS[name]
    columns = zip(*events) if events else [[]] * len(fields)
    pq.write_table(pa.table({f: pa.array(c, k) for (f, k), c in zip(fields, columns)}, schema=pa.schema(fields)), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


def in_time_order(data_root, name, folder, parts):
    table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet").sort_by("ts").to_pylist()
    step = -(-len(table) // parts)
    for i in range(parts):
        yield lambda i=i: add_file(folder, name, i, [tuple(r[f] for f, _ in SCHEMAS[name]) for r in table[i * step:(i + 1) * step]])


def test_interval_join_without_late_rows_equals_batch(spark, data_root, tmp_path):
    """Also when the job is stopped between two files."""
    *most, last = in_time_order(data_root, "marketing_events", tmp_path, 4)
    for write in most:
        write()
    joins.interval_join_stream(spark, str(tmp_path), output=f"{tmp_path}/out")
    last()
    resumed = joins.interval_join_stream(spark, str(tmp_path), output=f"{tmp_path}/out")
    expected = rows(marketing.interval_join(spark, f"{data_root}/sf0.001"))
    assert expected
    compare(rows(resumed), expected)


def test_window_join_equals_batch_when_one_stream_runs_ahead(spark, data_root, tmp_path):
    for write in in_time_order(data_root, "order_events", tmp_path, 1):
        write()
    first, *others = in_time_order(data_root, "pay_events", tmp_path, 3)
    first()
    joins.window_join_stream(spark, str(tmp_path), output=f"{tmp_path}/out")
    for write in others:
        write()
    resumed = joins.window_join_stream(spark, str(tmp_path), output=f"{tmp_path}/out")
    expected = rows(payments.window_join(spark, f"{data_root}/sf0.001"))
    assert expected
    compare(rows(resumed), expected)


MINUTE = 60_000
# Made-up events; the fourth file's browse lies far behind the third one's time.
LOTS = [[("u", "BROWSE", "a", at(0)), ("u", "BROWSE", None, at(10 * MINUTE)), ("v", "CLICK", "b", at(MINUTE))],
        [("u", "CLICK", "c", at(10 * MINUTE)), ("v", "BROWSE", "b", at(10 * MINUTE))],
        [("w", "CLICK", "c", at(60 * MINUTE)), ("w", "BROWSE", "c", at(60 * MINUTE))],
        [("u", "BROWSE", "late", at(9 * MINUTE)), ("w", "CLICK", "d", at(61 * MINUTE)), ("w", "BROWSE", "d", at(61 * MINUTE))],
        [("u", "CLICK", "late", at(9 * MINUTE)), ("x", "CLICK", "e", at(62 * MINUTE)), ("x", "BROWSE", "e", at(62 * MINUTE))]]


def test_state_is_forgotten_and_late_rows_pair_with_nothing_new(spark, tmp_path):
    for number, events in enumerate(LOTS):
        add_file(tmp_path, "marketing_events", number, events)
    run, waiting = new_run(spark, "pairs-test"), []
    stream = [table_stream(spark, str(tmp_path), "marketing_events") for _ in range(2)]
    log = run.changelog("pairs")
    query = run_until_caught_up(joins.clicks_with_browses(*stream), run, log.write, mode="append")
    for progress in query.recentProgress:
        waiting.append(progress["stateOperators"][0]["numRowsTotal"])
    # Rows that no later one can pair with are gone.
    assert waiting[-1] < max(waiting)
    found = {(r.click_ts.minute, r.browse_ts.minute, r.click_channel, r.browse_channel) for r in log.rows(spark).collect()}
    batch = marketing.interval_join(spark, write_tables(marketing_events=sum(LOTS, [])))
    every = {(r.click_ts.minute, r.browse_ts.minute, r.click_channel, r.browse_channel) for r in batch.collect()}
    assert found <= every and {p for p in every if "late" not in p} <= found


@pytest.mark.parametrize("name", ["interval_join_stream", "window_join_stream"])
def test_whole_tables_in_one_batch(spark, data_root, name):
    batch = {"interval_join_stream": marketing.interval_join, "window_join_stream": payments.window_join}[name]
    compare(rows(getattr(joins, name)(spark, f"{data_root}/odd")), rows(batch(spark, f"{data_root}/odd")))
