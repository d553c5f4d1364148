WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT make_timestamp(epoch_us(event_ts) // 3600000000 * 3600000000) AS bucket,
       (floor(temperature / 5) * 5)::DOUBLE AS band, count(*)::BIGINT AS n FROM v GROUP BY ALL
