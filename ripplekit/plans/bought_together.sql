-- Every pair of items that a user bought, counted by user.
WITH buys AS (SELECT DISTINCT user_id, item_id FROM behaviour_parsed WHERE behaviour = 'buy'),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_buyers
  FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_item_id, CAST(shared_buyers AS BIGINT) AS shared_buyers
FROM pairs WINDOW w AS (PARTITION BY item_id ORDER BY shared_buyers DESC, other_item_id) QUALIFY rank <= 3
