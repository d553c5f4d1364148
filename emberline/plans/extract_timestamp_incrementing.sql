SELECT * FROM db_readings
WHERE reading_timestamp > TIMESTAMPTZ '2025-03-10 12:00:00+00'
   OR (reading_timestamp = TIMESTAMPTZ '2025-03-10 12:00:00+00' AND reading_id > 150)
