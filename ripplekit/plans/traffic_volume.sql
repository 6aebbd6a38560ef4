-- Requests and bytes per client address and hour.
SELECT date_trunc('hour', t) AS window_start, ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes_sent
FROM response_parsed GROUP BY 1, 2
