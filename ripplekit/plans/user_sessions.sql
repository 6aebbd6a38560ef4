-- Visits of each user, cut at pauses of more than 30 minutes.
WITH marked AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM behaviour_parsed WINDOW w AS (PARTITION BY user_id ORDER BY ms, seq)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ms, seq) AS visit FROM marked)
SELECT user_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS event_count, count(*) FILTER (behaviour = 'pv') AS page_views,
       count(*) FILTER (behaviour = 'buy') AS purchases
FROM numbered GROUP BY user_id, visit
