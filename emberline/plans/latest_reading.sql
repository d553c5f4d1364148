WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id, arg_max(reading_id, (event_ts, reading_id)) AS reading_id, max(event_ts) AS event_ts,
       arg_max(temperature, (event_ts, reading_id)) AS temperature FROM v GROUP BY sensor_id
