-- Word counts per 5 s window of arrival time.
SELECT make_timestamp(epoch_us(arrived_at) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(arrived_at) // 5000000 + 1) * 5000000) AS window_end, word,
       CAST(count(*) AS BIGINT) AS word_count
FROM word_tokens GROUP BY ALL
