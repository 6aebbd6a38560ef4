-- Each step's rows that have an earlier one of the step before, found row by row.
WITH carts AS (
  SELECT * FROM behaviour_parsed c WHERE behaviour = 'cart' AND EXISTS (
    SELECT 1 FROM behaviour_parsed v WHERE v.behaviour = 'pv' AND v.user_id = c.user_id AND v.item_id = c.item_id AND v.ms < c.ms)),
buys AS (
  SELECT * FROM behaviour_parsed b WHERE behaviour = 'buy' AND EXISTS (
    SELECT 1 FROM carts c WHERE c.user_id = b.user_id AND c.item_id = b.item_id AND c.ms < b.ms)),
steps AS (
  SELECT * FROM behaviour_parsed WHERE behaviour = 'pv' UNION ALL SELECT * FROM carts UNION ALL SELECT * FROM buys)
SELECT make_timestamp(ms // 3600000 * 3600000000) AS window_start,
       count(DISTINCT user_id) FILTER (behaviour = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (behaviour = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (behaviour = 'buy') AS buyers
FROM steps GROUP BY 1
