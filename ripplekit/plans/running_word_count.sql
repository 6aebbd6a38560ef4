-- Running count per word in (seq, pos) order.
SELECT seq, pos, word, CAST(count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS BIGINT)
       AS running_count FROM word_tokens
