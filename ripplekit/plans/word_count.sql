-- Occurrences per word.
SELECT word, CAST(count(*) AS BIGINT) AS word_count FROM word_tokens GROUP BY word
