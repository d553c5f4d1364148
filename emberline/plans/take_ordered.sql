WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT (row_number() OVER (ORDER BY temperature DESC, reading_id))::INTEGER AS rank,
       reading_id, sensor_id, event_ts, temperature
FROM v ORDER BY temperature DESC, reading_id LIMIT 20
