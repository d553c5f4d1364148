WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT reading_id, sensor_id, event_ts, temperature,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM v
