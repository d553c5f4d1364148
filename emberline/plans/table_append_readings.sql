SELECT DISTINCT reading_id, NULL::VARCHAR AS reading_guid, event_ts AS reading_timestamp, temperature AS reading_value,
       location AS reading_description, sensor_id FROM sensor_readings
