-- Running count per sensor as retract/add pairs.
WITH n AS (SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM sensor_readings)
SELECT seq, sensor_id, true AS is_add, CAST(n AS BIGINT) AS reading_count FROM n
UNION ALL
SELECT seq, sensor_id, false, CAST(n - 1 AS BIGINT) FROM n WHERE n > 1
