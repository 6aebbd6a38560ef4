-- Readings per sensor per 10 s window of arrival time.
SELECT sensor_id, make_timestamp((epoch_ms(arrived_at) // 10000 + 1) * 10000 * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS reading_count
FROM sensor_readings GROUP BY ALL
