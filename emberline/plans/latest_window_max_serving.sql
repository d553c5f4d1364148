WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
w AS (SELECT sensor_id, (epoch_us(event_ts) // 10000000 + 1) * 10000000 AS we, temperature FROM v),
l AS (SELECT sensor_id, max(we) AS we FROM w GROUP BY sensor_id),
m AS (SELECT w.sensor_id, make_timestamp(w.we) AS window_end, max(temperature) AS max_temperature
      FROM w JOIN l USING (sensor_id, we) GROUP BY ALL),
s AS (SELECT DISTINCT sensor_id FROM sensors UNION SELECT sensor_id FROM m)
SELECT s.sensor_id, m.window_end, coalesce(m.max_temperature, 0.0) AS max_temperature
FROM s LEFT JOIN m USING (sensor_id)
