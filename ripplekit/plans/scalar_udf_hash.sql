-- JVM String.hashCode of the sensor id times 10, wrapped to a signed 32-bit integer.
WITH u AS (
  SELECT seq, sensor_id, unnest(range(len(sensor_id))) AS i FROM sensor_readings),
c AS (SELECT seq, sensor_id, i, unicode(substring(sensor_id, i + 1, 1)) AS cp FROM u),
h AS (SELECT seq, sensor_id,
             CAST(sum(CAST(cp AS HUGEINT) * CAST(pow(31, len(sensor_id) - 1 - i) AS HUGEINT) % 4294967296) % 4294967296 AS HUGEINT) AS h
      FROM c GROUP BY seq, sensor_id)
SELECT seq, sensor_id, CAST(CASE WHEN (h * 10) % 4294967296 >= 2147483648 THEN (h * 10) % 4294967296 - 4294967296
                                 ELSE (h * 10) % 4294967296 END AS INTEGER) AS id_hash
FROM h
