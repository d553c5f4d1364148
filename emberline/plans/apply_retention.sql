SELECT DISTINCT * FROM sensor_readings WHERE event_ts > TIMESTAMPTZ '2025-03-30 00:00:00+00'
