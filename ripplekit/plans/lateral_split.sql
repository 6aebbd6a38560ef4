-- '#'-separated words of every line with their UTF-16 lengths.
WITH t AS (SELECT seq, value, unnest(CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '(?:#)+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '(?:#)+$', ''), '#') END) AS word FROM word_lines)
SELECT seq, value AS line, word,
       CAST(coalesce(sum(CASE WHEN c IS NULL THEN 0 WHEN unicode(c) > 65535 THEN 2 ELSE 1 END), 0) AS INTEGER) AS length
FROM (SELECT seq, value, word, row_number() OVER () AS tid FROM t) q
LEFT JOIN LATERAL (SELECT unnest(string_split(word, '')) AS c) ON word <> ''
GROUP BY tid, seq, value, word
