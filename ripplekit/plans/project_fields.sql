-- Each reading's seq, id and temperature.
SELECT seq, sensor_id, temperature FROM sensor_readings
