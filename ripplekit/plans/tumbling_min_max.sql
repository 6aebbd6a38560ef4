-- Lowest and highest temperature per sensor per 5 s window of arrival time.
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp((epoch_ms(arrived_at) // 5000 + 1) * 5000 * 1000) AS end_ts
FROM sensor_readings GROUP BY sensor_id, end_ts
