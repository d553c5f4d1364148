WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
p AS (SELECT *, lag(temperature) OVER w AS previous, lag(event_ts) OVER w AS prev_ts FROM v
      WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ts, reading_id))
SELECT sensor_id, reading_id, event_ts, temperature, previous FROM p
WHERE previous > 0 AND temperature / previous > 1.1 AND epoch_us(event_ts) - epoch_us(prev_ts) < 3600000000
