-- Users that share an attacking address, followed from user to user.
WITH RECURSIVE attacks AS (
  SELECT DISTINCT user_id, unnest([ip1, ip2, ip3]) AS ip FROM failure_bursts),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM attacks a JOIN attacks b USING (ip)),
reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM attacks
  UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT user_id, min(other) AS campaign_id, CAST(count(*) AS BIGINT) AS campaign_users FROM reached GROUP BY user_id
