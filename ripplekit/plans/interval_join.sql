-- Clicks paired with the same user's browses in the 600 s before (inclusive).
SELECT c.user_id, c.ts AS click_ts, b.ts AS browse_ts, c.channel AS click_channel, b.channel AS browse_channel
FROM marketing_events c JOIN marketing_events b
  ON c.user_id = b.user_id AND b.ts BETWEEN c.ts - INTERVAL 600 SECOND AND c.ts
WHERE c.behaviour = 'CLICK' AND b.behaviour = 'BROWSE'
