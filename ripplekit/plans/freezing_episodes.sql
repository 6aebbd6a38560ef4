-- Runs of adjacent readings below 32 degrees per sensor, and one row for a sensor without any.
WITH placed AS (
  SELECT *, temperature < 32 AS freezing, row_number() OVER w AS n, lead(ts) OVER w AS next_ts
  FROM sensor_readings WHERE temperature IS NOT NULL WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq)),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY sensor_id, freezing ORDER BY n) AS island FROM placed),
episodes AS (
  SELECT sensor_id, min(ts) AS start_ts, CASE WHEN bool_and(next_ts IS NOT NULL) THEN max(next_ts) END AS end_ts,
         count(*) AS reading_count, min(temperature) AS min_temp
  FROM islands WHERE freezing GROUP BY sensor_id, island)
SELECT sensor_id, start_ts, end_ts, coalesce(reading_count, 0) AS reading_count, min_temp
FROM (SELECT DISTINCT sensor_id FROM sensor_readings) LEFT JOIN episodes USING (sensor_id)
