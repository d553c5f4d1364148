WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
c(city, off) AS (VALUES ('paris', 0.0::DOUBLE), ('tokyo', -10.0::DOUBLE), ('rio', 10.0::DOUBLE))
SELECT reading_id, city, city || '_' || sensor_id AS sensor_id, event_ts,
       (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) + off AS celsius
FROM v, c
