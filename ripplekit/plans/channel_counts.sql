-- Events per 5 s window, channel and behaviour, uninstalls excluded.
SELECT make_timestamp(epoch_ms(ts) // 5000 * 5000 * 1000) AS window_start,
       make_timestamp((epoch_ms(ts) // 5000 + 1) * 5000 * 1000) AS window_end, channel, behaviour,
       CAST(count(*) AS BIGINT) AS event_count
FROM marketing_events WHERE behaviour IS NULL OR behaviour <> 'UNINSTALL' GROUP BY ALL
