WITH chosen AS (
    SELECT DISTINCT reading_id, sensor_id, temperature, date_trunc('second', event_ts) AS bucket
    FROM sensor_readings
    WHERE sensor_id IN ('sensor_1', 'sensor_2') AND temperature IS NOT NULL AND temperature <> -999.0
      AND event_ts >= TIMESTAMP '2025-03-30 18:00:00' AND event_ts < TIMESTAMP '2025-03-31 00:00:00'),
seconds AS (
    SELECT unnest(range(TIMESTAMP '2025-03-30 18:00:00', TIMESTAMP '2025-03-31 00:00:00', INTERVAL 1 SECOND)) AS bucket)
SELECT s.sensor_id, b.bucket, avg(c.temperature) AS mean_temp
FROM (SELECT DISTINCT sensor_id FROM chosen) s CROSS JOIN seconds b
LEFT JOIN chosen c ON c.sensor_id = s.sensor_id AND c.bucket = b.bucket
GROUP BY s.sensor_id, b.bucket
