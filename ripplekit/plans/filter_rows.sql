-- All columns of sensor_1's readings.
SELECT * FROM sensor_readings WHERE sensor_id = 'sensor_1'
