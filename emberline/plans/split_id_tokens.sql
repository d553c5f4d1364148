WITH d AS (SELECT DISTINCT reading_id, sensor_id FROM sensor_readings WHERE sensor_id IS NOT NULL),
p AS (SELECT reading_id, string_split(sensor_id, '_') AS parts FROM d),
t AS (SELECT reading_id, (i - 1)::INTEGER AS pos, parts[i] AS token
      FROM p, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i))
SELECT reading_id, pos, token FROM t WHERE token <> '' AND token <> 'sensor'
