-- Three adjacent events fail / *fail / fail of one user within 10 s.
WITH e AS (
  SELECT user_id, event_type, ip, ts,
         lead(event_type, 1) OVER w AS t2, lead(event_type, 2) OVER w AS t3,
         lead(ip, 1) OVER w AS ip2, lead(ip, 2) OVER w AS ip3, lead(ts, 2) OVER w AS ts3
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, ts AS first_ts, ts3 AS last_ts, ip AS ip1, ip2, ip3 FROM e
WHERE event_type = 'fail' AND suffix(t2, 'fail') AND t3 = 'fail' AND epoch_ms(ts3) - epoch_ms(ts) < 10000
