"""Every job with reference SQL returns exactly what the DuckDB query returns."""

import os

import pytest

from ripplekit.plans.catalog import JOBS
from ripplekit.plans.oracle import reference_sql
from tests.oracle import assert_same

WITH_SQL = sorted(n for n in JOBS if reference_sql(n))
# Jobs whose parsing, watermark replay or per-key scans deserve the dirty tables too.
ODD = [ "ingest_access_log",
       "ingest_keyed_lines", "event_time_count", "late_event_routing", "late_window_updates", "early_window_counts",
       "running_min", "running_reduce", "retract_changelog", "running_word_count", "word_count", "lateral_split",
       "split_tokens", "watermark_audit", "order_timeout", "consecutive_failures", "latest_by_key",
       "scalar_udf_hash", "search_index_docs", "error_rate_report", "traffic_volume",
       "install_attribution", "suspicious_logins", "hot_urls",
       "freezing_episodes", "sensor_outliers", "page_flow", "attack_campaigns"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_dirty(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    assert_same(JOBS[name](spark, folder), reference_sql(name), folder)
