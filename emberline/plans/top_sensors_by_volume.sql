WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
c AS (SELECT sensor_id, count(*)::BIGINT AS n FROM v GROUP BY sensor_id)
SELECT (row_number() OVER (ORDER BY n DESC, sensor_id))::INTEGER AS rank, sensor_id, n
FROM c ORDER BY n DESC, sensor_id LIMIT 10
