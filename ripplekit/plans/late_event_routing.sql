-- Counts of on-time rows per (key, 10 s window) and one 'late' row per row whose window had closed.
WITH w AS (SELECT seq, key, ms, (ms // 10000 + 1) * 10000 AS wend,
                  coalesce(prev_max - 1 >= (ms // 10000 + 1) * 10000 - 1, false) AS is_late FROM keyed_parsed)
SELECT 'count' AS kind, key, make_timestamp((wend - 10000) * 1000) AS window_start,
       make_timestamp(wend * 1000) AS window_end, CAST(count(*) AS BIGINT) AS row_count,
       CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS ts
FROM w WHERE NOT is_late GROUP BY key, wend
UNION ALL
SELECT 'late', key, make_timestamp((wend - 10000) * 1000), make_timestamp(wend * 1000), NULL, seq,
       make_timestamp(ms * 1000)
FROM w WHERE is_late
