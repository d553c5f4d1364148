SELECT * FROM db_readings
WHERE reading_timestamp > TIMESTAMPTZ '2025-03-10 00:00:00+00' AND reading_timestamp <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
