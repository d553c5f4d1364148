WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
r AS (SELECT * FROM v WHERE epoch_us(event_ts) > epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 86400000000 AND epoch_us(event_ts) <= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00')),
c AS (SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature) AS k,
             count(*) OVER (PARTITION BY sensor_id) AS n FROM r)
SELECT sensor_id, (SELECT avg(temperature) FROM r WHERE r.sensor_id = c.sensor_id) AS mean_temp,
       avg(temperature) FILTER (WHERE k IN ((n + 1) // 2, n // 2 + 1)) AS median_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       min(temperature) FILTER (WHERE k >= 0.95 * n) AS p95_temp
FROM c GROUP BY sensor_id
