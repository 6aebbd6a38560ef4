-- Moves between site sections by signed-in visitors, with pauses of at most 30 minutes.
WITH pages AS (
  SELECT user_id, t, seq, array_to_string(string_split(string_split(url, '?')[1], '/')[1:2], '/') AS section
  FROM access_parsed WHERE user_id NOT IN ('-', '')),
steps AS (
  SELECT section AS from_section, lead(section) OVER w AS to_section, lead(t) OVER w - t AS pause
  FROM pages WHERE section NOT IN ('/static', '/favicon.ico', '/robots.txt')
  WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)),
moves AS (SELECT from_section, to_section, count(*) AS moves FROM steps WHERE pause <= INTERVAL 30 MINUTES GROUP BY ALL)
SELECT from_section, to_section, moves, moves / sum(moves) OVER (PARTITION BY from_section) AS share FROM moves
