WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, reading_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM d)
SELECT reading_id, sensor_id, event_ts, arrival_ts, make_timestamp(wm) AS watermark,
       coalesce(epoch_us(event_ts) < wm, false) AS is_late,
       coalesce(wm >= (epoch_us(event_ts) // 10000000 + 1) * 10000000, false) AS late_for_window
FROM w
