-- Distinct (sensor, arrival + 2 s).
SELECT DISTINCT sensor_id, arrived_at + INTERVAL 2 SECOND AS notice_at FROM sensor_readings
