-- Every good keyed line as a typed row.
SELECT seq, key, make_timestamp(ms * 1000) AS ts, arrived_at FROM keyed_parsed
