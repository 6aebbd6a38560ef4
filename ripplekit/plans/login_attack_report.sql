-- Per user: bursts, their span and distinct non-null addresses.
SELECT user_id, CAST(count(*) AS BIGINT) AS matches, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
       CAST((SELECT count(DISTINCT ip) FROM (SELECT unnest([ip1, ip2, ip3]) AS ip FROM failure_bursts f
             WHERE f.user_id = b.user_id)) AS BIGINT) AS distinct_ips
FROM failure_bursts b GROUP BY user_id
