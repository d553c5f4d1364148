WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
t AS (SELECT DISTINCT sensor_id, event_ts FROM v),
p AS (SELECT sensor_id, lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS gap_start,
             event_ts AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end,
       ((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000)::BIGINT AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
