-- Parsed access-log lines: JVM split on ' ', at least 7 fields, field 4 a real dd/MM/yyyy:HH:mm:ss UTC time.
WITH raw AS (
  SELECT seq, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM access_lines)
SELECT seq, f[1] AS ip, f[3] AS user_id, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t, f[6] AS method, f[7] AS url
FROM raw
WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
