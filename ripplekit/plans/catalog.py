"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from ripplekit.plans import alerts, keyed, logins, marketing, payments, readings, sensors, shop, visitors, weblog, words
from ripplekit.streaming import jobs as streams
from ripplekit.streaming import deliveries, joins, keyed_state, replay, window_state

JOBS = {
    # web shop: raw behaviour file
    "ingest_behaviour": shop.ingest_behaviour, "csv_table": shop.csv_table, "hot_items": shop.hot_items,
    "hot_categories": shop.hot_categories, "bought_together": shop.bought_together,
    "user_sessions": shop.user_sessions, "conversion_funnel": shop.conversion_funnel, "page_views": shop.page_views, "unique_visitors": shop.unique_visitors,
    "unique_visitors_approx": shop.unique_visitors_approx, "shop_hourly_report": shop.shop_hourly_report,
    # access log
    "ingest_access_log": weblog.ingest_access_log, "hot_urls": weblog.hot_urls, "topic_payload": weblog.topic_payload,
    "error_rate_report": weblog.error_rate_report, "traffic_volume": weblog.traffic_volume,
    "page_flow": weblog.page_flow, "pseudonymous_log": weblog.pseudonymous_log, "rolling_visitors": visitors.rolling_visitors,
    # key + time socket lines
    "ingest_keyed_lines": keyed.ingest_keyed_lines, "event_time_count": keyed.event_time_count,
    "short_window_count": keyed.short_window_count, "watermarked_count": keyed.watermarked_count,
    "late_event_routing": keyed.late_event_routing, "late_window_updates": keyed.late_window_updates,
    "early_window_counts": keyed.early_window_counts, "event_time_followups": keyed.event_time_followups,
    # sensors
    "project_fields": sensors.project_fields, "filter_rows": sensors.filter_rows,
    "freezing_alarm": sensors.freezing_alarm, "tumbling_avg": sensors.tumbling_avg,
    "tumbling_min_max": sensors.tumbling_min_max, "sliding_min": sensors.sliding_min,
    "sensor_minute_report": sensors.sensor_minute_report, "table_tumble_count": sensors.table_tumble_count,
    "group_count_sql": sensors.group_count_sql, "table_select_filter": sensors.table_select_filter,
    "sql_filter": sensors.sql_filter, "scalar_udf_hash": sensors.scalar_udf_hash,
    "window_udaf": sensors.window_udaf, "window_apply": sensors.window_apply,
    "partition_map": sensors.partition_map, "latest_by_key": sensors.latest_by_key,
    "arrival_time_followups": sensors.arrival_time_followups, "running_min": sensors.running_min,
    "running_reduce": sensors.running_reduce, "retract_changelog": sensors.retract_changelog,
    "database_append": sensors.database_append, "search_index_docs": sensors.search_index_docs,
    "rising_value_alert": alerts.rising_value_alert, "control_gate": alerts.control_gate,
    "periodic_running_count": alerts.periodic_running_count,
    "freezing_episodes": readings.freezing_episodes, "sensor_outliers": readings.sensor_outliers,
    # text lines
    "word_count": words.word_count, "running_word_count": words.running_word_count,
    "windowed_word_count": words.windowed_word_count, "split_tokens": words.split_tokens,
    "replicate_rows": words.replicate_rows, "lateral_split": words.lateral_split,
    # orders and payments
    "union_streams": payments.union_streams, "co_map": payments.co_map, "co_flat_map": payments.co_flat_map,
    "window_join": payments.window_join, "watermark_audit": payments.watermark_audit,
    "order_timeout": payments.order_timeout, "reconcile_payments": payments.reconcile_payments,
    "payment_health_report": payments.payment_health_report,
    # logins and marketing
    "consecutive_failures": logins.consecutive_failures, "login_attack_report": logins.login_attack_report,
    "suspicious_logins": logins.suspicious_logins, "attack_campaigns": logins.attack_campaigns,
    "install_attribution": marketing.install_attribution,
    "channel_counts": marketing.channel_counts,
    "channel_install_rate": marketing.channel_install_rate, "interval_join": marketing.interval_join,
    # continuous jobs
    "hot_items_stream": streams.hot_items_stream, "hot_urls_stream": streams.hot_urls_stream,
    "page_views_stream": streams.page_views_stream, "unique_visitors_stream": streams.unique_visitors_stream,
    "unique_visitors_approx_stream": streams.unique_visitors_approx_stream,
    "channel_counts_stream": streams.channel_counts_stream, "word_count_stream": streams.word_count_stream,
    "freezing_alarm_stream": streams.freezing_alarm_stream, "live_sensor_averages": streams.live_sensor_averages,
    "consecutive_failures_stream": replay.consecutive_failures_stream,
    "order_timeout_stream": replay.order_timeout_stream, "rising_value_alert_stream": replay.rising_value_alert_stream,
    "reconcile_payments_stream": replay.reconcile_payments_stream, "control_gate_stream": replay.control_gate_stream,
    "late_event_routing_stream": window_state.late_event_routing_stream,
    "early_window_counts_stream": window_state.early_window_counts_stream,
    "late_window_updates_stream": window_state.late_window_updates_stream,
    "periodic_running_count_stream": replay.periodic_running_count_stream,
    "group_count_sql_stream": streams.group_count_sql_stream,
    "interval_join_stream": joins.interval_join_stream, "window_join_stream": joins.window_join_stream,
    "search_index_docs_stream": deliveries.search_index_docs_stream,
    "latest_by_key_stream": deliveries.latest_by_key_stream,
    "database_append_stream": deliveries.database_append_stream,
    "retract_changelog_stream": keyed_state.retract_changelog_stream,
    "arrival_time_followups_stream": keyed_state.arrival_time_followups_stream,
    "watermark_audit_stream": streams.watermark_audit_stream,
}
