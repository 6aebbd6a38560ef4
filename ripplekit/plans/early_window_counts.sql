-- For each (key, 10 s window) and whole second b with first ts < b <= end: rows with ts < b.
WITH w AS (SELECT key, ms, (ms // 10000 + 1) * 10000 AS wend FROM keyed_parsed),
f AS (SELECT key, wend, min(ms) AS first_ms FROM w GROUP BY key, wend),
b AS (SELECT key, wend, s * 1000 AS b FROM f, range(first_ms // 1000 + 1, wend // 1000 + 1) t(s))
SELECT b.key, make_timestamp((b.wend - 10000) * 1000) AS window_start, make_timestamp(b.wend * 1000) AS window_end,
       make_timestamp(b.b * 1000) AS emit_at, CAST(count(*) AS BIGINT) AS row_count, b.b = b.wend AS is_final
FROM b JOIN w ON w.key = b.key AND w.wend = b.wend AND w.ms < b.b
GROUP BY b.key, b.wend, b.b
