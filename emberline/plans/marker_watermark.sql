WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(CASE WHEN sensor_id = 'sensor_1' THEN epoch_us(event_ts) END)
                OVER (ORDER BY arrival_ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 60000000 AS wm FROM d)
SELECT reading_id, sensor_id, event_ts, make_timestamp(wm) AS watermark,
       coalesce(epoch_us(event_ts) < wm, false) AS is_late FROM w
