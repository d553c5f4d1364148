WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
s AS (SELECT DISTINCT sensor_id FROM v WHERE epoch_us(event_ts) >= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 21900000000 AND epoch_us(event_ts) <= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00')),
t AS (SELECT sensor_id, epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 21600000000 + k * 60000000 AS tick_us, k FROM s, range(0, 361) r(k)),
a AS (SELECT t.sensor_id, t.k, t.tick_us,
             (SELECT avg(temperature) FROM v WHERE v.sensor_id = t.sensor_id
                AND epoch_us(v.event_ts) > t.tick_us - 300000000 AND epoch_us(v.event_ts) <= t.tick_us) AS avg_temp
      FROM t),
b AS (SELECT *, count(*) FILTER (WHERE avg_temp > 90.0) OVER w AS held, count(*) OVER w AS seen FROM a
      WINDOW w AS (PARTITION BY sensor_id ORDER BY k ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT sensor_id, make_timestamp(tick_us) AS tick, avg_temp,
       CASE WHEN avg_temp IS NULL THEN 'no_data' WHEN NOT (avg_temp > 90.0) THEN 'ok'
            WHEN held = 6 AND seen = 6 THEN 'alerting' ELSE 'pending' END AS state
FROM b
