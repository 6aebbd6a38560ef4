-- Counts per key in 5000 ms windows; a row is dropped when (max earlier ts - 2000 ms) >= window_end - 1 ms.
WITH w AS (SELECT key, (ms // 5000 + 1) * 5000 AS wend, prev_max FROM keyed_parsed)
SELECT key, make_timestamp((wend - 5000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS row_count
FROM w WHERE prev_max IS NULL OR prev_max - 2000 < wend - 1 GROUP BY key, wend
