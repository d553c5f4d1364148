WITH d AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL)
SELECT reading_id, sensor_id, event_ts, temperature FROM d
WHERE EXISTS (SELECT 1 FROM filter_switches f WHERE f.sensor_id = d.sensor_id AND f.duration_ms > 0
              AND epoch_us(d.event_ts) >= epoch_us(f.ts) AND epoch_us(d.event_ts) < epoch_us(f.ts) + f.duration_ms * 1000)
