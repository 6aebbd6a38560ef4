"""Continuous jobs: final results against batch bounds, and restarts from a checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ripplekit.plans import alerts, logins, marketing, payments, sensors, words
from ripplekit.sources.lines import parse_behaviour_lines
from ripplekit.sources.tables import read_table
from ripplekit.streaming import jobs, replay
from ripplekit.streaming.runtime import new_run, run_until_caught_up, table_stream
from tests.oracle import compare
from tests.tables import at, write_tables


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _all_pv_counts(spark, folder):
    pv = parse_behaviour_lines(read_table(spark, folder, "behaviour_lines")).rows.where("behaviour = 'pv'")
    return {r[0]: r[1] for r in pv.groupBy(F.window("ts", "1 hour").start).count().collect()}


def test_word_count_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    compare(_rows(jobs.word_count_stream(spark, folder)), _rows(words.word_count(spark, folder)))


def test_freezing_alarm_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    compare(_rows(jobs.freezing_alarm_stream(spark, folder)), _rows(sensors.freezing_alarm(spark, folder)))


def _split_table(src_folder, name, parts, dst_folder, upto):
    """Write the first ``upto`` of ``parts`` slices of a table (by seq) as files of a folder table."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by("seq")
    out = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # The file source takes files in modification-time order: make it the arrival order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_hot_items_stream_resumes_from_checkpoint(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    once, twice = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="twice-")
    _split_table(src, "behaviour_lines", 3, once, 3)
    expected = _rows(jobs.hot_items_stream(spark, once, output=tempfile.mkdtemp(prefix="out-")))
    out = tempfile.mkdtemp(prefix="out-")
    _split_table(src, "behaviour_lines", 3, twice, 2)
    jobs.hot_items_stream(spark, twice, output=out)
    _split_table(src, "behaviour_lines", 3, twice, 3)
    resumed = _rows(jobs.hot_items_stream(spark, twice, output=out, checkpoint=os.path.join(out, "_checkpoint")))
    compare(resumed, expected)
    shutil.rmtree(once)
    shutil.rmtree(twice)


def test_gated_replay_leaves_out_late_rows(spark, data_root, tmp_path):
    """Rows that arrive behind the watermark are reported apart, and the final
    result equals the batch job over the remaining rows."""
    import json

    import pyarrow.compute as pc

    from ripplekit.streaming.runtime import table_stream

    src = os.path.join(data_root, "sf0.01")
    streamed = str(tmp_path / "in")
    _split_table(src, "order_events", 6, streamed, 6)
    # Deliver the earliest slice after the second one, so its rows arrive behind the watermark.
    first = os.path.join(streamed, "order_events.parquet", "part-000.parquet")
    os.utime(first, (1_700_000_001.5, 1_700_000_001.5))
    final, late = replay.run_gated(
        spark, "order_timeout", table_stream(spark, streamed, "order_events"), ["order_id"], ["event_type"],
        replay.OrderTimeouts(), "order_id string, status string, create_us bigint, pay_us bigint, emitted_us bigint",
        "2 seconds", None, str(tmp_path / "out"))
    late_seqs = {json.loads(r.late_row)["seq"] for r in late.collect()}
    assert late_seqs, "the short delay should leave some rows out"
    table = pq.read_table(os.path.join(src, "order_events.parquet"))
    kept = table.filter(pc.invert(pc.is_in(table["seq"], value_set=pa_array(sorted(late_seqs)))))
    batch_dir = str(tmp_path / "batch")
    os.makedirs(batch_dir)
    pq.write_table(kept, os.path.join(batch_dir, "order_events.parquet"))
    got = final.select("order_id", "status", F.col("create_us"), F.col("pay_us"), F.col("emitted_us"))
    expected = payments.order_timeout(spark, batch_dir).select(
        "order_id", "status", F.unix_micros("create_ts"), F.unix_micros("pay_ts"), F.unix_micros("emitted_at"))
    compare(_rows(got), _rows(expected))


def pa_array(values):
    import pyarrow as pa
    return pa.array(values, type=pa.int64())


def test_early_window_counts_stream_equals_batch(spark, data_root, tmp_path):
    from ripplekit.plans import keyed
    from ripplekit.streaming import window_state
    src = os.path.join(data_root, "sf0.001")
    _split_table(src, "keyed_lines", 3, str(tmp_path), 3)
    compare(_rows(window_state.early_window_counts_stream(spark, str(tmp_path))),
            _rows(keyed.early_window_counts(spark, src)))


def test_late_event_routing_stream_keeps_every_row(spark, data_root, tmp_path):
    from ripplekit.plans import keyed
    from ripplekit.streaming import window_state
    src = os.path.join(data_root, "sf0.001")
    _split_table(src, "keyed_lines", 4, str(tmp_path), 4)
    routed = window_state.late_event_routing_stream(spark, str(tmp_path))
    counted = routed.where("kind = 'count'").agg(F.sum("row_count")).first()[0]
    late = routed.where("kind = 'late'").count()
    assert counted + late == keyed.ingest_keyed_lines(spark, src).count()


def test_periodic_running_count_stream_resumes(spark, data_root, tmp_path):
    from ripplekit.plans import alerts
    src = os.path.join(data_root, "sf0.001")
    part = str(tmp_path / "in")
    out = str(tmp_path / "out")
    _split_table(src, "sensor_readings", 3, part, 2)
    replay.periodic_running_count_stream(spark, part, output=out)
    _split_table(src, "sensor_readings", 3, part, 3)
    resumed = replay.periodic_running_count_stream(spark, part, output=out,
                                                   checkpoint=os.path.join(out, "_checkpoint"))
    compare(_rows(resumed), _rows(alerts.periodic_running_count(spark, src)))


def test_group_count_sql_stream_equals_batch(spark, data_root, tmp_path):
    from ripplekit.plans import sensors as sensor_jobs
    src = os.path.join(data_root, "sf0.001")
    _split_table(src, "sensor_readings", 3, str(tmp_path), 3)
    compare(_rows(jobs.group_count_sql_stream(spark, str(tmp_path))),
            _rows(sensor_jobs.group_count_sql(spark, src)))


def test_unfinished_stream_raises(spark, data_root):
    stream = table_stream(spark, f"{data_root}/sf0.001", "word_lines")
    with pytest.raises(TimeoutError):
        run_until_caught_up(stream, new_run(spark, "unfinished"), lambda batch, _: batch.count(), mode="append", timeout_s=0.01)


def _late_lines(folder):
    """Made-up lines in three files. The second file's ``a 3`` and ``a 4`` lie behind
    the watermark of the first, but their window is open; ``a 2`` in the third comes after it closed."""
    import datetime as dt

    import pyarrow as pa
    out = os.path.join(folder, "keyed_lines.parquet")
    os.makedirs(out)
    seq = 0
    for i, lines in enumerate((["a 1", "a 8"], ["a 3", "a 4", "b 31"], ["a 2", "b 32"])):
        at = [dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)] * len(lines)
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(pa.table({"seq": pa.array(range(seq, seq + len(lines)), pa.int64()),
                                 "arrived_at": pa.array(at, pa.timestamp("us", "UTC")), "value": lines}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        seq += len(lines)


def test_late_rows_of_open_windows_count(spark, tmp_path):
    from ripplekit.streaming import window_state
    _late_lines(str(tmp_path))
    routed = window_state.late_event_routing_stream(spark, str(tmp_path)).where("key = 'a'").collect()
    assert sorted((r.kind, r.row_count, r.seq) for r in routed) == [("count", 4, None), ("late", None, 5)]
    early = window_state.early_window_counts_stream(spark, str(tmp_path)).where("key = 'a' AND is_final").collect()
    assert [r.row_count for r in early] == [4]
    # With 30 s of allowed lateness the last row still corrects the window's count.
    updates = window_state.late_window_updates_stream(spark, str(tmp_path), size_ms=10_000, delay="0 seconds",
                                                lateness_ms=30_000).where("key = 'a'").collect()
    assert sorted((r.row_count, r.is_update) for r in updates) == [(4, False), (5, True)]


GATED = {"consecutive_failures": logins, "order_timeout": payments, "rising_value_alert": alerts,
         "reconcile_payments": payments, "control_gate": alerts, "periodic_running_count": alerts}


@pytest.mark.parametrize("name", GATED)
def test_gated_streams_equal_their_batch_jobs(spark, data_root, name):
    """One file holds the whole table, so no row is late."""
    folder = os.path.join(data_root, "sf0.01" if name in ("control_gate", "periodic_running_count") else "sf0.001")
    expected = _rows(getattr(GATED[name], name)(spark, folder))
    assert expected
    compare(_rows(getattr(replay, f"{name}_stream")(spark, folder)), expected)


def test_gate_with_a_negative_duration_and_fine_times(spark):
    """Made-up commands and readings, some a few microseconds apart."""
    us = dt.timedelta(microseconds=1)
    folder = write_tables(
        gate_controls=[("s", at(0), -5, 1), ("s", at(100), 10, 2)],
        sensor_readings=[("s", at(1), 1.0, 3, at(0)), ("s", at(1), 2.0, 4, at(0) + us), ("s", at(1) + us, 3.0, 5, at(110)),
                         ("s", at(1), 4.0, 6, at(110) + us)])
    found = _rows(replay.control_gate_stream(spark, folder))
    compare(found, _rows(alerts.control_gate(spark, folder)))
    assert {row[3] for row in found} == {3, 5}


def test_unbroken_streams_equal_their_batch_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    compare(_rows(jobs.channel_counts_stream(spark, folder)), _rows(marketing.channel_counts(spark, folder)))
    views = parse_behaviour_lines(read_table(spark, folder, "behaviour_lines")).rows.where("behaviour = 'pv'")
    exact = {r[0]: r[1] for r in views.groupBy(F.window("ts", "1 hour").start).agg(F.count_distinct("user_id")).collect()}
    assert {r.window_start: r.visitors for r in jobs.unique_visitors_stream(spark, folder).collect()} == exact
    estimated = jobs.unique_visitors_approx_stream(spark, folder).collect()
    assert len(estimated) == len(exact) and all(abs(r.visitors_estimate - exact[r.window_start]) <= 0.05 * exact[r.window_start] for r in estimated)
    averages = jobs.live_sensor_averages(spark, folder)
    assert averages.agg(F.sum("reading_count")).first()[0] == sensors.readings(spark, folder).count()
