-- Top 5 URLs per 10 min window sliding by 5 s, brute force over 120 windows per request.
WITH r AS (
  SELECT url, epoch_ms(t) AS ms,
         max(epoch_ms(t)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM access_parsed),
fanned AS (SELECT url, (ms // 5000 + i) * 5000 AS wend, prev_max FROM r, range(1, 121) t(i)),
counts AS (SELECT wend, url, count(*) AS c FROM fanned WHERE prev_max IS NULL OR prev_max < wend GROUP BY wend, url),
ranked AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY c DESC, url COLLATE "C") AS rn FROM counts)
SELECT make_timestamp((wend - 600000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(rn AS INTEGER) AS rank, url, CAST(c AS BIGINT) AS request_count
FROM ranked WHERE rn <= 5
