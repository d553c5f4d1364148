SELECT reading_id, (((row_number() OVER (ORDER BY reading_id)) - 1) % 10 + 1)::INTEGER AS seq
FROM db_readings
