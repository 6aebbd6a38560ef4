-- Id and temperature of sensor_1's readings.
SELECT sensor_id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_1'
