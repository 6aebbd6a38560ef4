-- Mean, count and bounds (epoch ms) of each sensor's 5 s arrival-time windows.
SELECT sensor_id, avg(temperature) AS avg_temp, CAST(count(*) AS BIGINT) AS reading_count,
       epoch_ms(arrived_at) // 5000 * 5000 AS window_start_ms, (epoch_ms(arrived_at) // 5000 + 1) * 5000 AS window_end_ms
FROM sensor_readings GROUP BY ALL
