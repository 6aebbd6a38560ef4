-- Installs over browses per channel and hour.
SELECT date_trunc('hour', ts) AS window_start, channel,
       count(*) FILTER (behaviour = 'BROWSE') AS browses, count(*) FILTER (behaviour = 'INSTALL') AS installs,
       count(*) FILTER (behaviour = 'INSTALL') / nullif(count(*) FILTER (behaviour = 'BROWSE'), 0) AS install_rate
FROM marketing_events WHERE behaviour IN ('BROWSE', 'INSTALL') GROUP BY 1, 2
