-- Per sensor, the non-null reading with the highest seq.
SELECT sensor_id, arg_max(temperature, seq) AS temperature, arg_max(ts, seq) AS ts
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
