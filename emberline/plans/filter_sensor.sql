WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT reading_id, sensor_id, event_ts, temperature FROM v WHERE sensor_id = 'sensor_9'
