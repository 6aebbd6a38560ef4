-- Order-side and provider-side events, duplicates kept.
SELECT order_id, event_type, ts, seq FROM order_events
UNION ALL SELECT order_id, event_type, ts, seq FROM pay_events
