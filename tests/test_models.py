"""Timer-driven jobs against one-event-at-a-time replays, on real and dirty tables;
approximate counts against exact ones; scans independent of chunking."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ripplekit.plans import alerts, payments, words
from tests import models

SCALES = ["sf0.001", "odd"]


def _counter(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_rising_value_alert(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = alerts.rising_value_alert(spark, d).select("sensor_id", F.unix_millis("alert_ts"), "temperature")
    assert _counter(got) == models.rising_alerts(pd.read_parquet(f"{d}/sensor_readings.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_periodic_running_count(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = alerts.periodic_running_count(spark, d).select("sensor_id", F.unix_millis("report_at"), "reading_count")
    assert _counter(got) == models.periodic_reports(pd.read_parquet(f"{d}/sensor_readings.parquet"))


@pytest.mark.parametrize("scale", SCALES)
def test_control_gate(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = _counter(alerts.control_gate(spark, d).select("seq"))
    exp = models.gate_passes(pd.read_parquet(f"{d}/sensor_readings.parquet"),
                             pd.read_parquet(f"{d}/gate_controls.parquet"))
    assert {k[0]: v for k, v in got.items()} == dict(exp)


@pytest.mark.parametrize("scale", SCALES)
def test_reconcile_payments(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = payments.reconcile_payments(spark, d).select(
        "status", "order_id", F.unix_millis("order_ts"), F.unix_millis("pay_ts"), "provider",
        F.unix_millis("emitted_at"))
    exp = models.reconcile(pd.read_parquet(f"{d}/order_events.parquet"), pd.read_parquet(f"{d}/pay_events.parquet"))
    assert _counter(got) == exp


def test_scans_do_not_depend_on_chunking(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    results = []
    for size in ("40", "100000"):
        spark.conf.set("spark.ripplekit.scan.rowsPerChunk", size)
        results.append(_counter(words.running_word_count(spark, d)))
    spark.conf.set("spark.ripplekit.scan.rowsPerChunk", "150")
    assert results[0] == results[1]
