-- Tokens split on '_' (JVM rules) with their positions.
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(?:_)+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '(?:_)+$', ''), '_') END)[i] AS token
FROM (SELECT *, unnest(range(1, len(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(?:_)+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '(?:_)+$', ''), '_') END) + 1)) AS i FROM word_lines)
