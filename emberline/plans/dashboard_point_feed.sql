WITH v AS (SELECT DISTINCT * EXCLUDE (sensor_id), sensor_id[8:] AS sensor FROM sensor_readings
           WHERE regexp_full_match(sensor_id, 'sensor_[0-9]+') AND temperature IS NOT NULL AND temperature <> -999.0),
s AS (SELECT DISTINCT sample_id, ts, smoke_value FROM smoke_samples WHERE smoke_value IS NOT NULL),
h AS (SELECT *, (SELECT arg_max(smoke_value, (s.ts, s.sample_id)) FROM s WHERE s.ts <= v.event_ts) AS smoke FROM v WHERE temperature > 100)
SELECT 'temperature_readings' AS measurement, sensor, event_ts AS ts, arg_max(temperature, reading_id) AS value FROM v GROUP BY ALL
UNION ALL
SELECT 'smoke_alerts', sensor, event_ts, count(*)::DOUBLE FROM h WHERE smoke IS NULL OR smoke <= 3 GROUP BY ALL
UNION ALL
SELECT 'sensor_pressure', sensor_num::HUGEINT::VARCHAR AS sensor, updated_ts, arg_max(pressure, update_id)::DOUBLE
FROM pressure_updates WHERE pressure IS NOT NULL AND sensor_num >= 0 AND sensor_num = floor(sensor_num) GROUP BY ALL
