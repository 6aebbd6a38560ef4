-- Mean temperature per sensor per 5 s window of arrival time.
SELECT sensor_id, make_timestamp(epoch_ms(arrived_at) // 5000 * 5000 * 1000) AS window_start,
       make_timestamp((epoch_ms(arrived_at) // 5000 + 1) * 5000 * 1000) AS window_end, avg(temperature) AS avg_temp
FROM sensor_readings GROUP BY ALL
