-- Readings per sensor.
SELECT sensor_id, CAST(count(sensor_id) AS BIGINT) AS reading_count FROM sensor_readings GROUP BY sensor_id
