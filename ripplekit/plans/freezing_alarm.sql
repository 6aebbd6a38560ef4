-- Every reading with an alarm flag for temperatures below 32.
SELECT sensor_id, ts, temperature, seq, coalesce(temperature < 32.0, false) AS is_alarm FROM sensor_readings
