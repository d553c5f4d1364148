SELECT DISTINCT 'reading' AS source, reading_id AS event_id, event_ts AS ts, sensor_id AS subject,
       temperature AS value FROM sensor_readings WHERE sensor_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'smoke', sample_id, ts, detector, smoke_value FROM smoke_samples
