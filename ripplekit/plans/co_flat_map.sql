-- Order rows twice, payment rows once.
SELECT order_id, 'order' AS source, event_type AS detail, ts FROM order_events, range(2)
UNION ALL SELECT order_id, 'payment', event_type, ts FROM pay_events
