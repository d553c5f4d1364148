WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
w AS (SELECT *, make_timestamp((epoch_us(event_ts) // 10000000 + 1) * 10000000) AS window_end,
             row_number() OVER (PARTITION BY sensor_id, epoch_us(event_ts) // 10000000
                                ORDER BY event_ts, reading_id) AS rn
      FROM v)
SELECT sensor_id, window_end, reading_id, event_ts, temperature FROM w WHERE rn = 1
