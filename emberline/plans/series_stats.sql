WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id, min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp,
       arg_max(temperature, (event_ts, reading_id)) AS current_temp, max(event_ts) AS current_ts
FROM v GROUP BY sensor_id
