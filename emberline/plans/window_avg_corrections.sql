WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
w AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, reading_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
             (epoch_us(event_ts) // 5000000 + 1) * 5000000 AS e,
             (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS c FROM v)
SELECT sensor_id, make_timestamp(e) AS window_end,
       avg(c) FILTER (WHERE wm IS NULL OR wm < e) AS emitted_avg, avg(c) AS full_avg,
       count(*) FILTER (WHERE NOT (wm IS NULL OR wm < e))::BIGINT AS n_dropped
FROM w GROUP BY ALL HAVING count(*) FILTER (WHERE NOT (wm IS NULL OR wm < e)) > 0
