-- Successes whose three directly preceding events of the user are fail / *fail / fail within 10 s.
WITH e AS (
  SELECT *, lag(event_type, 1) OVER w AS t3, lag(event_type, 2) OVER w AS t2, lag(event_type, 3) OVER w AS t1,
         lag(ts, 1) OVER w AS ts3, lag(ts, 3) OVER w AS ts1
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT seq, user_id, ts1 AS first_failure_ts, ts AS login_ts, ip FROM e
WHERE event_type = 'success' AND t1 = 'fail' AND suffix(t2, 'fail') AND t3 = 'fail' AND epoch_us(ts3) - epoch_us(ts1) < 10000000
