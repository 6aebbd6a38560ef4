-- Per reading in seq order: the sensor's first ts and its minimum temperature so far.
SELECT seq, sensor_id,
       first_value(ts) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS first_ts,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS min_temp
FROM sensor_readings
