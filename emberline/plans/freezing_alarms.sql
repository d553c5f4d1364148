WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id, reading_id, event_ts, temperature,
       'detected a freezing temperature of ' || CAST(temperature AS VARCHAR) || ' from sensor ' || sensor_id AS message
FROM v WHERE temperature < 32.0
