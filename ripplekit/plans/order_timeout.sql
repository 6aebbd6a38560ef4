-- A create is paid when the next event of the order is a pay within 5 s, times out when no next event
-- comes within 5 s, and gives nothing otherwise.
WITH e AS (
  SELECT order_id, event_type, ts, lead(event_type) OVER w AS n_type, lead(ts) OVER w AS n_ts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, CASE WHEN n_ts IS NOT NULL AND n_ts < ts + INTERVAL 5 SECOND THEN 'paid' ELSE 'timeout' END AS status,
       ts AS create_ts,
       CASE WHEN n_ts IS NOT NULL AND n_ts < ts + INTERVAL 5 SECOND THEN n_ts END AS pay_ts,
       CASE WHEN n_ts IS NOT NULL AND n_ts < ts + INTERVAL 5 SECOND THEN n_ts ELSE ts + INTERVAL 5 SECOND END AS emitted_at
FROM e
WHERE event_type = 'create'
  AND (n_ts IS NULL OR n_ts >= ts + INTERVAL 5 SECOND OR n_type = 'pay')
