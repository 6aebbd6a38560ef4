-- Distinct (key, ts + 10 s) over good keyed lines.
SELECT DISTINCT key, make_timestamp((ms + 10000) * 1000) AS notice_at FROM keyed_parsed
