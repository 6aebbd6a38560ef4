-- Per merged row: least of the two sources' (max ts among earlier rows - 1 ms), null until both have rows.
WITH m AS (
  SELECT 'order' AS source, seq, ts, epoch_ms(ts) AS o, NULL::BIGINT AS p FROM order_events
  UNION ALL SELECT 'payment', seq, ts, NULL, epoch_ms(ts) FROM pay_events),
w AS (SELECT *, max(o) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mo,
                max(p) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp FROM m)
SELECT source, seq, ts, CASE WHEN mo IS NOT NULL AND mp IS NOT NULL
                             THEN make_timestamp((least(mo, mp) - 1) * 1000) END AS watermark FROM w
