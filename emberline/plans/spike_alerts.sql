WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS previous FROM v)
SELECT sensor_id, reading_id, event_ts, temperature, previous FROM p
WHERE previous > 0 AND temperature / previous > 1.1
