-- Every good access-log line as a typed request.
SELECT seq, ip, user_id, t AS ts, method, url FROM access_parsed
