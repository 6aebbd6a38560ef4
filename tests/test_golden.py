"""Hand-derived cases: each job on a few rows built here (all rows are made up for the tests)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ripplekit.functions.text import jvm_split
from ripplekit.plans import alerts, keyed, logins, marketing, payments, sensors, words
from ripplekit.sources.lines import text_lines
from tests.tables import at, base_ms, write_tables

B = base_ms()
S = B // 1000


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def ms(col):
    return F.unix_millis(col) - F.lit(B)


def test_jvm_split_rules(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (" a",), (None,)], "v string")
    got = [r[0] for r in df.select(jvm_split("v", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], None]




def test_word_count_and_running(spark):
    d = write_tables(word_lines=[(1, at(0), "hello world"), (2, at(1), "hello scala")])
    assert rows(words.word_count(spark, d), "word", "word_count") == [("hello", 2), ("scala", 1), ("world", 1)]
    assert rows(words.running_word_count(spark, d), "seq", "pos", "word", "running_count") == [
        (1, 0, "hello", 1), (1, 1, "world", 1), (2, 0, "hello", 2), (2, 1, "scala", 1)]


def test_split_replicate_lateral(spark):
    d = write_tables(word_lines=[(1, at(0), "x_x"), (2, at(0), "y_y"), (3, at(0), "white gray black"),
                                 (4, at(0), "hello#world")])
    assert len(words.split_tokens(spark, d).where("seq <= 2").collect()) == 4
    assert rows(words.replicate_rows(spark, d), "token") == [("black",), ("black",), ("white",)]
    assert rows(words.lateral_split(spark, d).where("seq = 4"), "word", "length") == [("hello", 5), ("world", 5)]


def test_co_map_and_flat_map(spark):
    d = write_tables(order_events=[("o1", "create", at(0), 1), ("o2", "pay", at(1), 2)],
                     pay_events=[("o1", "bankline", at(2), 3), ("o3", "paycloud", at(3), 4)])
    assert payments.co_map(spark, d).count() == 4
    assert rows(payments.co_flat_map(spark, d).groupBy("source").count(), "source", "count") == [
        ("order", 4), ("payment", 2)]


def test_interval_join_bounds(spark):
    click = ("u", "CLICK", "c", at(3_600_000))
    browses = [("u", "BROWSE", "b", at(t * 1000)) for t in (2999, 3000, 3600, 3601)]
    d = write_tables(marketing_events=[click] + browses)
    got = rows(marketing.interval_join(spark, d).select(ms("browse_ts").alias("b")), "b")
    assert got == [(3_000_000,), (3_600_000,)]


def test_window_join_cross_product(spark):
    d = write_tables(order_events=[("a", "x", at(1000), 1), ("b", "x", at(2000), 2), ("b", "y", at(3000), 3)],
                     pay_events=[("a", "p", at(1000), 4), ("b", "p", at(2000), 5), ("b", "q", at(3000), 6)])
    assert payments.window_join(spark, d).count() == 5


def _reconcile(spark, orders, pays):
    d = write_tables(order_events=[(o, "pay", at(t), i) for i, (o, t) in enumerate(orders)],
                     pay_events=[(o, "bankline", at(t), 100 + i) for i, (o, t) in enumerate(pays)])
    r = payments.reconcile_payments(spark, d)
    return rows(r.select("status", "order_id", ms("emitted_at").alias("e")), "status", "order_id", "e")


def test_reconcile_reference_case(spark):
    got = _reconcile(spark, [("1", 2000), ("2", 3000), ("3", 4000)], [("1", 5000), ("4", 5000), ("5", 5000)])
    assert got == [("matched", "1", 5000), ("order_only", "2", 8000), ("order_only", "3", 9000),
                   ("pay_only", "4", 10000), ("pay_only", "5", 10000)]


def test_reconcile_wait_boundary_and_leftover_timer(spark):
    assert _reconcile(spark, [("1", 1000)], [("1", 6000)]) == [("matched", "1", 6000)]
    assert _reconcile(spark, [("1", 1000)], [("1", 6001)]) == [("order_only", "1", 6000), ("pay_only", "1", 11001)]
    assert _reconcile(spark, [("1", 1000), ("1", 4000)], [("1", 7000)]) == [
        ("order_only", "1", 6000), ("pay_only", "1", 9000)]


def _logins(spark, events):
    d = write_tables(login_events=[("u1", t, f"0.0.0.{i}", at(s * 1000), i) for i, (t, s) in enumerate(events)])
    return logins.consecutive_failures(spark, d)


def test_consecutive_failures(spark):
    assert _logins(spark, [("fail", 1), ("fail", 2), ("fail", 3)]).count() == 1
    assert _logins(spark, [("fail", 1), ("fail", 2), ("fail", 3), ("fail", 4)]).count() == 2
    assert _logins(spark, [("fail", 1), ("fail", 2), ("fail", 11)]).count() == 0
    assert _logins(spark, [("fail", 1), ("fail", 2), ("success", 3), ("fail", 4)]).count() == 0
    assert rows(_logins(spark, [("fail", 1), ("fail", 2), ("fail", 3)]), "ip1", "ip2", "ip3") == [
        ("0.0.0.0", "0.0.0.1", "0.0.0.2")]


def _timeouts(spark, events):
    d = write_tables(order_events=[(o, t, at(m), i) for i, (o, t, m) in enumerate(events)])
    r = payments.order_timeout(spark, d)
    return rows(r.select("order_id", "status", ms("emitted_at").alias("e")), "order_id", "status", "e")


def test_order_timeout(spark):
    assert _timeouts(spark, [("o1", "create", 2000), ("o2", "create", 3000), ("o2", "pay", 4000)]) == [
        ("o1", "timeout", 7000), ("o2", "paid", 4000)]
    assert _timeouts(spark, [("o1", "create", 1000), ("o1", "pay", 6000)]) == [("o1", "timeout", 6000)]
    assert _timeouts(spark, [("o1", "create", 1000), ("o1", "modify", 2000), ("o1", "pay", 3000)]) == []


def _readings(values, sensor="sensor_1"):
    return [(sensor, at(t), v, i, at(t)) for i, (t, v) in enumerate(values)]


def test_rising_value_alert(spark):
    d = write_tables(sensor_readings=_readings([(1000, 10.0), (1500, 11.0), (2000, 11.0), (3000, 12.0), (3500, 9.0)]))
    got = rows(alerts.rising_value_alert(spark, d).select(ms("alert_ts").alias("t"), "temperature"), "t",
               "temperature")
    assert got == [(2500, 11.0)]


def test_a_sensor_that_only_rises_is_split(spark, monkeypatch):
    """Two thousand rises without a fall, then one that cancels the last timer."""
    times, sizes, scan = [300 * i + i * i % 211 for i in range(2000)], [], alerts.scan_groups

    def counted(df, keys, *args, **kwargs):
        sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return scan(df, keys, *args, **kwargs)

    monkeypatch.setattr(alerts, "scan_groups", counted)
    readings = [(t, float(i)) for i, t in enumerate(times)] + [(times[-1] + 1, -1.0)]
    d = write_tables(sensor_readings=_readings(readings))
    got = rows(alerts.rising_value_alert(spark, d).select(ms("alert_ts").alias("t"), "temperature"), "t", "temperature")
    want, due = [], -1
    for t in times[1:]:
        if t > due:
            due = t + 1000
            want.append((due, float(sum(other <= due for other in times) - 1)))
    assert got == [w for w in want if w[0] < times[-1] + 1] and max(sizes) < len(times) / 2


def test_attack_campaigns_follow_shared_addresses(spark):
    """Made-up attacks: u1 - u2 - u3 share addresses in a chain, u4 none, u5 only a missing one."""
    attacked = {"u1": "abc", "u2": "cde", "u3": "efg", "u4": "xyz", "u5": [None] * 3, "u6": [None] * 3}
    events = [(u, "fail", ip, at(1000 * k), 10 * n + k) for n, (u, ips) in enumerate(attacked.items()) for k, ip in enumerate(ips)]
    found = logins.attack_campaigns(spark, write_tables(login_events=events)).collect()
    assert sorted(tuple(r) for r in found) == [("u1", "u1", 3), ("u2", "u1", 3), ("u3", "u1", 3), ("u4", "u4", 1),
                                               ("u5", "u5", 1), ("u6", "u6", 1)]


def test_periodic_running_count(spark):
    d = write_tables(sensor_readings=_readings([(1000, 1.0), (4000, 1.0), (12000, 1.0), (30000, 1.0)]))
    got = rows(alerts.periodic_running_count(spark, d).select(ms("report_at").alias("t"), "reading_count"), "t",
               "reading_count")
    assert got == [(11000, 2), (22000, 3), (40000, 4)]


def test_periodic_running_count_splits_a_busy_sensor(spark, monkeypatch):
    times, sizes, scan = [1000 * i + i * i % 700 for i in range(3000)] + [5_000_000], [], alerts.scan_groups

    def counted(df, keys, *args, **kwargs):
        sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return scan(df, keys, *args, **kwargs)

    monkeypatch.setattr(alerts, "scan_groups", counted)
    d = write_tables(sensor_readings=_readings([(t, 1.0) for t in times]))
    got = rows(alerts.periodic_running_count(spark, d).select(ms("report_at").alias("t"), "reading_count"), "t",
               "reading_count")
    want, due = [], -1
    for t in times:
        if t > due:
            due = t + 10_000
            want.append((due, sum(other <= due for other in times)))
    assert got == want and max(sizes) < len(times) / 2


def test_times_keep_microseconds(spark):
    late = dt.timedelta(microseconds=400)
    readings = [("sensor_1", at(1000), 1.0, 1, at(1000) + late), ("sensor_1", at(1000), 2.0, 2, at(11000) + late)]
    d = write_tables(sensor_readings=readings, gate_controls=[("sensor_1", at(1000), 10000, 1)])
    assert rows(alerts.control_gate(spark, d), "temperature") == [(1.0,)]
    got = rows(alerts.periodic_running_count(spark, d).select(F.unix_micros("report_at").alias("t"), "reading_count"),
               "t", "reading_count")
    assert [(t % 60_000_000, n) for t, n in got] == [(11_000_400, 2)]


def test_payment_times_keep_microseconds(spark):
    """A payment a fraction of a millisecond after the limit no longer matches."""
    later = dt.timedelta(microseconds=400)
    d = write_tables(order_events=[("o1", "pay", at(1000), 1), ("o2", "pay", at(1000) + later, 3)],
                     pay_events=[("o1", "p", at(6000) + later, 2), ("o2", "p", at(6000) + later, 4)])
    def day(col):
        return F.unix_micros(col) - F.lit(1000 * B)
    found = payments.reconcile_payments(spark, d).select("status", "order_id", day("emitted_at").alias("t"))
    assert rows(found, "order_id", "status", "t") == [("o1", "order_only", 6_000_000), ("o1", "pay_only", 11_000_400),
                                                      ("o2", "matched", 6_000_400)]
    marks = payments.watermark_audit(spark, d).select("seq", day("watermark").alias("t"))
    assert rows(marks, "seq", "t") == [(1, None), (2, None), (3, 999_000), (4, 999_400)]


def test_control_gate_durations(spark):
    readings = _readings([(1000, 1.0), (2000, 2.0), (900000, 3.0)])
    for duration, passing in ((0, [(1.0,)]), (-5, [(1.0,)]), (10**17, [(1.0,), (2.0,), (3.0,)])):
        d = write_tables(sensor_readings=readings, gate_controls=[("sensor_1", at(1000), duration, 1)])
        assert rows(alerts.control_gate(spark, d), "temperature") == passing


def test_text_lines_follow_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\n2\n")
    (tmp_path / "b.txt").write_text("\n".join(map(str, range(3, 900))))
    found = text_lines(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in found] == [(i, str(i + 1)) for i in range(899)]


def test_control_gate_first_timer_closes(spark):
    d = write_tables(sensor_readings=_readings([(500, 1.0), (5000, 2.0), (11000, 3.0), (12000, 4.0)], "sensor_2"),
                     gate_controls=[("sensor_2", at(1000), 10000, 1), ("sensor_2", at(7000), 10000, 2),
                                    ("sensor_2", at(100), None, 3)])
    assert rows(alerts.control_gate(spark, d), "temperature") == [(2.0,), (3.0,)]


def _keyed(values):
    return [(i, at(0), v) for i, v in enumerate(values)]


def test_late_event_routing(spark):
    d = write_tables(keyed_lines=_keyed([f"a {S + 1}", f"a {S + 12}", f"a {S + 11}", f"a {S + 5}"]))
    got = keyed.late_event_routing(spark, d)
    assert rows(got.where("kind = 'count'").select(ms("window_start").alias("w"), "row_count"), "w", "row_count") == [
        (0, 1), (10000, 2)]
    assert rows(got.where("kind = 'late'").select(ms("ts").alias("t")), "t") == [(5000,)]


def test_late_window_updates(spark):
    d = write_tables(keyed_lines=_keyed([f"a {S + s}" for s in (1, 2, 10, 3, 15, 4)]))
    got = rows(keyed.late_window_updates(spark, d).select(ms("window_start").alias("w"), "row_count", "is_update"),
               "w", "row_count", "is_update")
    assert got == [(0, 2, False), (0, 3, True), (10000, 1, False), (15000, 1, False)]


def test_early_window_counts(spark):
    d = write_tables(keyed_lines=_keyed([f"a {B + m}" for m in (1233, 2500, 2700)]))
    got = rows(keyed.early_window_counts(spark, d, unit="ms").select(ms("emit_at").alias("b"), "row_count",
                                                                      "is_final"), "b", "row_count", "is_final")
    assert got[0] == (2000, 1, False)
    assert got[1:] == [(b, 3, b == 10000) for b in range(3000, 10001, 1000)]


def test_event_time_followups(spark):
    d = write_tables(keyed_lines=_keyed([f"a {S + 1}", f"a {S + 1}", f"a {S + 2}"]))
    assert rows(keyed.event_time_followups(spark, d).select(ms("notice_at").alias("t")), "t") == [(11000,), (12000,)]


def test_hash_function_matches_jvm(spark):
    d = write_tables(sensor_readings=_readings([(0, 1.0)]) + _readings([(0, 1.0)], "sensor_10"))
    got = rows(sensors.scalar_udf_hash(spark, d), "sensor_id", "id_hash")
    assert got == [("sensor_1", -263751368), ("sensor_10", 413642664)]


def test_freezing_alarm_threshold(spark):
    d = write_tables(sensor_readings=_readings([(0, 31.9), (1, 32.0), (2, None)]))
    assert rows(sensors.freezing_alarm(spark, d), "temperature", "is_alarm") == [
        (None, False), (31.9, True), (32.0, False)]


def test_running_reduce_and_changelog(spark):
    d = write_tables(sensor_readings=_readings([(1000, 5.0), (2000, 3.0), (3000, 4.0)]))
    got = rows(sensors.running_reduce(spark, d), "seq", "ts_ms", "min_temp")
    assert got == [(0, B + 1000, 5.0), (1, 0, 3.0), (2, 0, 3.0)]
    d2 = write_tables(sensor_readings=_readings([(1000, 5.0), (2000, 3.0)]))
    assert rows(sensors.retract_changelog(spark, d2), "seq", "is_add", "reading_count") == [
        (0, True, 1), (1, False, 1), (1, True, 2)]


def test_task_lifecycle_runs_teardown_on_failure(spark):
    import tempfile

    from ripplekit.operators.tasks import map_with_lifecycle
    marks = tempfile.mkdtemp(prefix="lifecycle-")

    def setup(task_index):
        return os.path.join(marks, f"task-{task_index}")

    def fail(pdf, resource, task_index):
        raise ValueError("made-up failure for the test")

    def teardown(resource):
        open(resource, "w").close()

    df = spark.range(10).repartition(2).selectExpr("id AS seq")
    try:
        map_with_lifecycle(df, fail, "seq bigint", setup, teardown).collect()
    except Exception:
        pass
    assert os.listdir(marks)


def test_filter_with_quote_in_value(spark):
    d = write_tables(sensor_readings=_readings([(0, 1.0)], "o'clock"))
    assert sensors.table_select_filter(spark, d, "o'clock").count() == 1


def _orders():
    return [("o1", "create", at(0), 1), ("o1", "pay", at(1000), 2), ("o2", "create", at(0), 3)]


def test_payment_outputs_stand_apart(spark, tmp_path):
    d = write_tables(order_events=_orders(), pay_events=[("o1", "quickwallet", at(2000), 4), ("o3", "paycloud", at(0), 5)])
    assert rows(payments.order_timeout(spark, d, outputs=str(tmp_path / "orders")), "order_id", "status") == [
        ("o1", "paid"), ("o2", "timeout")]
    assert spark.read.parquet(str(tmp_path / "orders" / "status=timeout")).count() == 1
    payments.reconcile_payments(spark, d, outputs=str(tmp_path / "payments"))
    assert sorted(p.name for p in (tmp_path / "payments").glob("status=*")) == ["status=matched", "status=pay_only"]


class FileHash:
    """Stands in for a key-value store: one file for each field."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, name, field, value):
        with open(f"{self.folder}/{name}.{field}", "w") as file:
            file.write(value)


def test_deliveries_and_task_setup(spark, tmp_path):
    import uuid
    d = write_tables(sensor_readings=_readings([(0, 1.0), (1000, 2.5), (2000, None)]))
    hashes, bodies, tasks = (str(tmp_path / n) for n in ("hashes", "bodies", "tasks"))
    for folder in (hashes, bodies, tasks):
        os.mkdir(folder)

    def post(body, folder=bodies):
        with open(f"{folder}/{uuid.uuid4()}", "w") as file:
            file.write(body)

    def count(task, folder=tasks):
        post(str(task["rows"]), folder)

    def contents(folder):
        return sorted(open(f"{folder}/{name}").read() for name in os.listdir(folder))

    sensors.latest_by_key(spark, d, client=lambda: FileHash(hashes))
    assert os.listdir(hashes) == ["sensor.sensor_1"] and contents(hashes) == ["2.5"]
    sensors.search_index_docs(spark, d, post=post)
    assert sorted(b.count("SensorReading(") for b in contents(bodies)) == [1, 2]
    sensors.partition_map(spark, d, teardown=count).collect()
    assert sum(map(int, contents(tasks))) == 3
