WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id, max(temperature) AS max_temp, max(temperature) >= 100.0 AS is_critical FROM v
WHERE epoch_us(event_ts) > epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 3600000000 AND epoch_us(event_ts) <= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') GROUP BY sensor_id
