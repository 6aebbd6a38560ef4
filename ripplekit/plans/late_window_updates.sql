-- 5 s windows, 5 s delay, 5 s allowed lateness: first count of on-time rows, then a new total per accepted late row.
WITH w AS (SELECT seq, key, (ms // 5000 + 1) * 5000 AS wend, prev_max - 5000 AS wm FROM keyed_parsed),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < wend - 1 THEN 'on' WHEN wm < wend - 1 + 5000 THEN 'late'
                     ELSE 'drop' END AS cls FROM w),
ons AS (SELECT key, wend, count(*) AS n FROM c WHERE cls = 'on' GROUP BY key, wend),
lates AS (SELECT c.key, c.wend, coalesce(o.n, 0) AS n0,
                 row_number() OVER (PARTITION BY c.key, c.wend ORDER BY c.seq) AS r
          FROM c LEFT JOIN ons o ON o.key = c.key AND o.wend = c.wend WHERE cls = 'late')
SELECT key, make_timestamp((wend - 5000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(n AS BIGINT) AS row_count, false AS is_update FROM ons
UNION ALL
SELECT key, make_timestamp((wend - 5000) * 1000), make_timestamp(wend * 1000), CAST(n0 + r AS BIGINT),
       (n0 > 0 OR r > 1) FROM lates
