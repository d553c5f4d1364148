WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
w AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, reading_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
             (epoch_us(event_ts) // 5000000 + 1) * 5000000 AS e FROM v)
SELECT sensor_id, make_timestamp(e) AS window_end,
       avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS avg_celsius
FROM w WHERE wm IS NULL OR wm < e GROUP BY ALL
