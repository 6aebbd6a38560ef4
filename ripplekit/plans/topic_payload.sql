-- Every raw access-log line as a message payload.
SELECT seq, value FROM access_lines
