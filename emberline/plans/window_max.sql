WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id,
       make_timestamp((epoch_us(event_ts) // 10000000 + 1) * 10000000) AS window_end,
       max(temperature) AS max_temp
FROM v GROUP BY ALL
