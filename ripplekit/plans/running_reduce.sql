-- Per reading in seq order: epoch ms for the sensor's first reading, else 0, and the minimum so far.
SELECT seq, sensor_id,
       CASE WHEN row_number() OVER (PARTITION BY sensor_id ORDER BY seq) = 1 THEN epoch_ms(ts) ELSE 0 END AS ts_ms,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS min_temp
FROM sensor_readings
