-- Top 3 categories per 1 h window sliding by 5 min, brute force: every pv row fanned out
-- to its 12 windows, late when an earlier pv row (by seq) reached the window end.
WITH pv AS (
  SELECT seq, category_id, ms,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM behaviour_parsed WHERE behaviour = 'pv'),
fanned AS (
  SELECT category_id, (ms // 300000 + i) * 300000 AS wend, prev_max FROM pv, range(1, 13) t(i)),
counts AS (
  SELECT wend, category_id, count(*) AS c FROM fanned
  WHERE prev_max IS NULL OR prev_max < wend GROUP BY wend, category_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wend ORDER BY c DESC, category_id) AS rn FROM counts)
SELECT make_timestamp((wend - 3600000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       CAST(rn AS INTEGER) AS rank, category_id, CAST(c AS BIGINT) AS view_count
FROM ranked WHERE rn <= 3
