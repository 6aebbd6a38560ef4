-- Counts per key in 10000 ms windows; a row is dropped when (max earlier ts - 5000 ms) >= window_end - 1 ms.
WITH w AS (SELECT key, (ms // 10000 + 1) * 10000 AS wend, prev_max FROM keyed_parsed)
SELECT key, make_timestamp((wend - 10000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS row_count
FROM w WHERE prev_max IS NULL OR prev_max - 5000 < wend - 1 GROUP BY key, wend
