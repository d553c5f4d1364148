WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
r AS (SELECT * FROM v WHERE epoch_us(event_ts) >= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 3600000000 AND epoch_us(event_ts) < epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00')),
s AS (SELECT DISTINCT sensor_id FROM r),
g AS (SELECT sensor_id, i FROM s, range(0, 720) t(i)),
m AS (SELECT sensor_id, (epoch_us(event_ts) - (epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 3600000000)) // 5000000 AS i, avg(temperature) AS mean_temp
      FROM r GROUP BY ALL)
SELECT g.sensor_id, make_timestamp(epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 3600000000 + g.i * 5000000) AS bucket, m.mean_temp
FROM g LEFT JOIN m USING (sensor_id, i)
