SELECT * FROM db_readings WHERE reading_id > 150
