-- Per sensor and event-time minute: count, mean, min, max and alarms below 32.
SELECT sensor_id, make_timestamp(epoch_ms(ts) // 60000 * 60000 * 1000) AS window_start,
       CAST(count(*) AS BIGINT) AS reading_count, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, CAST(count(*) FILTER (WHERE temperature < 32.0) AS BIGINT) AS alarm_count
FROM sensor_readings GROUP BY ALL
