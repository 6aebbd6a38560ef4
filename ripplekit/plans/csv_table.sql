-- Lines that are exactly five comma-separated fields with integer fields 1, 2, 3 and 5.
WITH f AS (SELECT string_split(value, ',') AS f FROM behaviour_lines)
SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id, TRY_CAST(f[3] AS INTEGER) AS category_id,
       CASE WHEN f[4] = '' THEN NULL ELSE f[4] END AS behaviour, TRY_CAST(f[5] AS BIGINT) AS epoch_s
FROM f
WHERE len(f) = 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
