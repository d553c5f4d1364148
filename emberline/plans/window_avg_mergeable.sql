WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id,
       make_timestamp((epoch_us(event_ts) // 15000000 + 1) * 15000000) AS window_end,
       sum(temperature) AS sum_temp, count(*)::BIGINT AS n, sum(temperature) / count(*) AS avg_temp
FROM v GROUP BY ALL
