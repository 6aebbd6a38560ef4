-- Parsed access-log lines with status and size: JVM split on ' ', at least 7 fields, field 4 a real dd/MM/yyyy:HH:mm:ss UTC time.
WITH raw AS (
  SELECT seq, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
  FROM response_lines)
SELECT f[1] AS ip, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t, f[7] AS url,
       TRY_CAST(f[9] AS INTEGER) AS status, coalesce(TRY_CAST(f[10] AS BIGINT), 0) AS bytes
FROM raw
WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
  AND regexp_full_match(f[9], '[1-5][0-9]{2}') AND regexp_full_match(f[10], '-|[0-9]{1,12}')
