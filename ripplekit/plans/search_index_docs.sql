-- One {"data": "SensorReading(id,ms,temp)"} document per reading.
SELECT 'sensor' AS index_name, 'readingData' AS doc_type,
       json_object('data', 'SensorReading(' || sensor_id || ',' || epoch_ms(ts) || ',' ||
                   coalesce(CAST(temperature AS VARCHAR), 'null') || ')')::VARCHAR AS document
FROM sensor_readings
