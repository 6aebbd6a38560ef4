-- Tokens of every word line split on ' ' with JVM rules (trailing empties dropped), with 0-based positions.
SELECT seq, arrived_at, value, CAST(i - 1 AS INTEGER) AS pos, (CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(?: )+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '(?: )+$', ''), ' ') END)[i] AS word
FROM (SELECT *, unnest(range(1, len(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(?: )+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '(?: )+$', ''), ' ') END) + 1)) AS i FROM word_lines)
