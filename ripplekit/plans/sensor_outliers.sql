-- Readings more than three standard deviations from the mean of the same sensor's last minute.
WITH usable AS (SELECT * FROM sensor_readings WHERE isfinite(temperature)),
told AS (
  SELECT r.seq, r.sensor_id, r.ts, r.temperature, avg(b.temperature) AS expected_temp, stddev_samp(b.temperature) AS spread
  FROM usable r JOIN usable b ON r.sensor_id = b.sensor_id AND b.ts < r.ts AND b.ts >= r.ts - INTERVAL 60 SECONDS
  GROUP BY r.seq, r.sensor_id, r.ts, r.temperature HAVING count(*) >= 10)
SELECT seq, sensor_id, ts, temperature, expected_temp FROM told WHERE abs(temperature - expected_temp) > 3 * spread
