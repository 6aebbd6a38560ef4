-- Each install with the same user's last click at or before it.
WITH clicks AS (
  SELECT user_id, ts, min(channel) AS channel FROM marketing_events WHERE behaviour = 'CLICK' GROUP BY user_id, ts)
SELECT i.user_id, i.ts AS install_ts, i.channel AS install_channel, c.ts AS click_ts, c.channel AS click_channel
FROM (SELECT * FROM marketing_events WHERE behaviour = 'INSTALL') i
ASOF LEFT JOIN clicks c ON i.user_id = c.user_id AND i.ts >= c.ts
