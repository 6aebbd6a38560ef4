-- Share of failed requests per site section and 10 minutes.
WITH r AS (
  SELECT time_bucket(INTERVAL 10 MINUTES, t, TIMESTAMP '1970-01-01') AS window_start, status,
         array_to_string(string_split(string_split(url, '?')[1], '/')[1:2], '/') AS section
  FROM response_parsed)
SELECT window_start, section, count(*) AS requests, count(*) FILTER (status < 500 AND status >= 400) AS client_errors,
       count(*) FILTER (status >= 500) AS server_errors, count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM r GROUP BY window_start, section
