-- Each input mapped on its own and merged.
SELECT order_id, 'order' AS source, event_type AS detail, ts FROM order_events
UNION ALL SELECT order_id, 'payment', event_type, ts FROM pay_events
