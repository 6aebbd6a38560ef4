"""Work and state that must not grow faster than the input. All rows are made up."""

import os

from pyspark.sql import functions as F
from ripplekit.plans import sensors
from ripplekit.streaming import jobs, replay
from tests.tables import at, base_ms, write_tables
from tests.test_stream_joins import add_file


def test_ranked_windows_keep_one_count_per_row_not_per_window(spark, tmp_path):
    """A request lies in 120 windows, but the checkpoint holds it once."""
    lines = [(n, f"10.0.0.1 - - 06/05/2024:00:{n:02d}:00 +0000 GET /{n % 7} HTTP/1.1") for n in range(40)]
    found = jobs.hot_urls_stream(spark, write_tables(access_lines=lines), output=str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/_checkpoint/counts").count() == 40
    assert {(r.url, r.request_count) for r in found if r.window_end == at(600_000).replace(tzinfo=None)} == {
        ("/0", 2), ("/1", 2), ("/2", 2), ("/3", 1), ("/4", 1)}


def test_hot_items_keep_one_count_per_item_and_slide(spark, tmp_path):
    """Thirty views of two items within five minutes make two counts, each for twelve windows."""
    views = [(n, f"1,{n % 3 // 2},7,pv,{base_ms() // 1000 + n}") for n in range(30)]
    found = jobs.hot_items_stream(spark, write_tables(behaviour_lines=views), output=str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/_checkpoint/counts").count() == 2
    assert len(found) == 24 and {(r.rank, r.item_id, r.view_count) for r in found} == {(1, 0, 20), (2, 1, 10)}


def test_an_order_is_remembered_until_it_is_paid_or_times_out(spark, tmp_path):
    """The watermark passes each file's orders with the next file; only "b" is still open then."""
    files = [[("a", "create", at(0), 1), ("b", "create", at(9_000), 2), ("a", "pay", at(1_000), 3), ("c", "x", at(10_000), 4)],
             [("b", "pay", at(13_000), 5), ("c", "create", at(30_000), 6)]]
    for number, events in enumerate(files):
        add_file(tmp_path / "in", "order_events", number, events)
    found = replay.order_timeout_stream(spark, str(tmp_path / "in"), delay="0 seconds", output=f"{tmp_path}/out").collect()
    assert sorted((r.order_id, r.status) for r in found) == [("a", "paid"), ("b", "paid"), ("c", "timeout")]
    machines = spark.read.parquet(f"{tmp_path}/out/_checkpoint/machines")
    assert [r.order_id for r in machines.where("batch_id = 0").collect()] == ["b"]


def test_a_payment_waits_for_its_order_in_a_later_file(spark, tmp_path):
    orders = [[("a", "pay", at(1_000), 1), ("z", "pay", at(2_000), 2)], [("b", "pay", at(4_000), 3)]]
    payments = [[("b", "card", at(1_500), 4)], [("a", "card", at(3_000), 5)]]
    for number in range(2):
        add_file(tmp_path / "in", "order_events", number, orders[number])
        add_file(tmp_path / "in", "pay_events", number, payments[number])
        found = replay.reconcile_payments_stream(spark, str(tmp_path / "in"), delay="0 seconds", output=f"{tmp_path}/out")
    assert sorted((r.order_id, r.status) for r in found.collect()) == [("a", "matched"), ("b", "matched"), ("z", "order_only")]
    assert spark.read.parquet(f"{tmp_path}/out/_checkpoint/waiting").count() == 5


def test_a_busy_key_waits_as_rows_not_in_its_machine(spark, tmp_path):
    readings = [("s", at(n), 1.0, n, at(n)) for n in range(2_000)]
    folder = write_tables(sensor_readings=readings, gate_controls=[("s", at(500), 1_000, 1)])
    found = replay.control_gate_stream(spark, folder, delay="1 second", output=str(tmp_path))
    assert sorted(r.seq for r in found.collect()) == list(range(500, 1_501))
    machines = spark.read.parquet(f"{tmp_path}/_checkpoint/machines").agg(F.max(F.length("doc"))).first()[0]
    assert machines < 100 and os.path.isdir(f"{tmp_path}/_checkpoint/waiting")


def test_a_window_function_gets_each_window_whole(spark):
    def spread(sensor_id, start_ms, end_ms, temperatures):
        return sensor_id, float(temperatures.max() - temperatures.min()), len(temperatures), start_ms, end_ms

    folder = write_tables(sensor_readings=[("s", at(0), 4.0, 1, at(0)), ("t", at(0), 1.0, 2, at(10)), ("s", at(0), 9.0, 3, at(4_999)),
                                           ("s", at(0), 2.0, 4, at(5_000))])
    found = sensors.window_apply(spark, folder, fn=spread).collect()
    assert sorted((r.sensor_id, r.avg_temp, r.reading_count) for r in found) == [("s", 0.0, 1), ("s", 5.0, 2), ("t", 0.0, 1)]
