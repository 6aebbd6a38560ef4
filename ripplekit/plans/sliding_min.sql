-- Lowest temperature per sensor per 10 s window sliding by 5 s (arrival time).
WITH f AS (SELECT sensor_id, temperature, (epoch_ms(arrived_at) // 5000 - i) * 5000 AS ws
           FROM sensor_readings, range(0, 2) t(i))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       min(temperature) AS min_temp
FROM f GROUP BY sensor_id, ws
