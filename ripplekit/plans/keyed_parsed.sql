-- Parsed 'key seconds' lines: JVM split on ' ', at least two fields, integer seconds.
WITH raw AS (
  SELECT seq, arrived_at, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM keyed_lines)
SELECT seq, f[1] AS key, TRY_CAST(f[2] AS BIGINT) * 1000 AS ms, arrived_at,
       max(TRY_CAST(f[2] AS BIGINT) * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
FROM raw
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
