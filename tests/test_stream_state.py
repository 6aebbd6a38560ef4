"""Continuous jobs with deliveries, state and timers: failures half-way, restarts, several files."""

import json
import os
from collections import defaultdict

import pytest

from ripplekit.plans import sensors
from ripplekit.sources.connectors import append_batch_once
from ripplekit.streaming import jobs, keyed_state
from ripplekit.streaming.files import ingest_behaviour_stream
from tests.oracle import compare
from tests.tables import at, write_tables
from tests.test_stream_joins import add_file, in_time_order, rows

# Made-up readings in three files, read in this order; some arrived before ones that are read earlier.
READINGS = [[("s1", at(0), 50.0, 1, at(0)), ("s1", at(1), 51.0, 9, at(1)), ("s2", at(2), None, 2, at(2))],
            [("s1", at(3), 52.0, 5, at(3)), ("s2", at(4), 20.0, 6, at(4)), ("s2", at(4), 20.0, 7, at(4))],
            [("s1", at(5), None, 10, at(5)), ("s3", at(6), 0.0, 11, at(6)), ("s1", at(7), 53.0, 3, at(7))]]


def growing(folder, upto=3):
    for number, events in enumerate(READINGS[:upto]):
        add_file(folder, "sensor_readings", number, events)
    return str(folder)


@pytest.fixture
def whole():
    return write_tables(sensor_readings=sum(READINGS, []))


class FolderHash:
    """Stands in for a key-value store: one file for each field. Fails once, after two fields."""

    def __init__(self, folder):
        self.folder, self.written = folder, 0

    def hset(self, name, field, value):
        if self.written == 1 and not os.path.exists(f"{self.folder}/failed"):
            open(f"{self.folder}/failed", "w").close()
            raise ConnectionError("made up for the test")
        self.written += 1
        with open(f"{self.folder}/{name}-{field}", "w") as file:
            file.write(value)


def test_a_batch_that_fails_half_way_leaves_no_rows(spark, tmp_path):
    """The target lacks a column, so the copy within the database fails."""
    url = f"jdbc:derby:memory:{tmp_path.name}{os.getpid()};create=true"
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    good = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "name string, n int")
    assert append_batch_once(good, 0, "job", url, "counts", properties)
    with pytest.raises(Exception):
        append_batch_once(good.selectExpr("name", "'much' AS n"), 1, "job", url, "counts", properties)
    assert append_batch_once(good.limit(1), 1, "job", url, "counts", properties)
    assert not append_batch_once(good, 1, "job", url, "counts", properties)
    assert append_batch_once(good.limit(1), 1, "other job", url, "counts", properties)
    assert spark.read.jdbc(url, "counts", properties=properties).count() == 5


def test_retract_changelog_resumes(spark, data_root, tmp_path):
    """Files in the order of arrival give the batch changelog, also over a restart."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_root}/sf0.001/sensor_readings.parquet").sort_by("seq").to_pylist()
    fields = ("sensor_id", "ts", "temperature", "seq", "arrived_at")
    for number in range(2):
        events = [tuple(r[f] for f in fields) for r in table[number * 700:(number + 1) * 700]]
        add_file(tmp_path, "sensor_readings", number, events)
        found = keyed_state.retract_changelog_stream(spark, str(tmp_path), output=f"{tmp_path}/out")
    compare(rows(found), rows(sensors.retract_changelog(spark, f"{data_root}/sf0.001")))


def test_retract_changelog_counts_readings_as_they_are_read(spark, tmp_path):
    found = keyed_state.retract_changelog_stream(spark, growing(tmp_path)).collect()
    added = {r.seq: r.reading_count for r in found if r.is_add}
    assert added == {1: 1, 9: 2, 5: 3, 3: 4, 10: 5, 2: 1, 6: 2, 7: 3, 11: 1}
    assert {r.seq: r.reading_count for r in found if not r.is_add} == {s: n - 1 for s, n in added.items() if n > 1}


def test_notices_wait_for_the_clock_and_survive_a_stop(spark, tmp_path):
    data, out = growing(tmp_path / "in"), f"{tmp_path}/out"
    with pytest.raises(TimeoutError):
        keyed_state.arrival_time_followups_stream(spark, data, delay_ms=30_000, output=out, timeout_s=20)
    found = keyed_state.arrival_time_followups_stream(spark, data, output=out, timeout_s=300).collect()
    counts = defaultdict(int)
    for r in found:
        counts[r.sensor_id] += r.reading_count
        assert r.sent_at >= r.notice_at
    assert counts == {"s1": 5, "s2": 3, "s3": 1} and len({(r.sensor_id, r.notice_at) for r in found}) == len(found)


def test_notices_survive_a_stop_between_micro_batches(spark, tmp_path):
    data, out = growing(tmp_path / "in"), f"{tmp_path}/out"
    with pytest.raises(TimeoutError):  # the second micro-batch would come much later
        keyed_state.arrival_time_followups_stream(spark, data, interval="1 day", output=out, timeout_s=20)
    found = keyed_state.arrival_time_followups_stream(spark, data, output=out, timeout_s=300).collect()
    assert sum(r.reading_count for r in found) == 9


def test_a_silent_stream_holds_the_watermark(spark, data_root, tmp_path):
    for write in in_time_order(data_root, "order_events", tmp_path, 3):
        write()
    add_file(tmp_path, "pay_events", 0, [])
    found = jobs.watermark_audit_stream(spark, str(tmp_path), output=f"{tmp_path}/out").collect()
    assert found and {r.watermark for r in found} == {None}
    for number, ms in ((1, 5_000), (2, 6_000)):  # made-up payments early in the day
        add_file(tmp_path, "pay_events", number, [("o", "p", at(ms), number)])
        found = jobs.watermark_audit_stream(spark, str(tmp_path), output=f"{tmp_path}/out").collect()
    assert {r.seq: r.watermark for r in found if r.source == "payment"} == {1: None, 2: at(4_999).replace(tzinfo=None)}


def test_text_lines_are_numbered_over_restarts(spark, tmp_path):
    folder, out = tmp_path / "lines", f"{tmp_path}/out"
    folder.mkdir()
    lots = [{"a.txt": "1,2,3,pv,4\r\n1,2,3,pv,4\n", "b.txt": "\n5,6,7,buy,8\n"}, {"c.txt": "bad\n9,9,9,cart,9"}]
    for lot in lots:
        for name, text in lot.items():
            (folder / name).write_bytes(text.encode())
        found = ingest_behaviour_stream(spark, str(folder), output=out)
    assert sorted((r.line_no, r.user_id) for r in found.collect()) == [(2, 1), (4, 5), (6, 9)]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted((r.line_no, r.value) for r in rejects) == [(1, "1,2,3,pv,4\r"), (3, ""), (5, "bad")]
    (folder / "a2.txt").write_text("1,2,3,pv,4\n")
    with pytest.raises(Exception, match="sorts before"):
        ingest_behaviour_stream(spark, str(folder), output=out)
