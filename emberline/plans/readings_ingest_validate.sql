SELECT DISTINCT *, CASE WHEN sensor_id IS NULL OR NOT regexp_full_match(sensor_id, 'sensor_[0-9]+') THEN 'bad_sensor_id'
                        WHEN temperature IS NULL THEN 'missing_temperature'
                        WHEN temperature = -999.0 THEN 'sensor_error' ELSE 'ok' END AS status
FROM sensor_readings
