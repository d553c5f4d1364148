WITH u AS (SELECT DISTINCT * FROM reading_updates),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY update_ts DESC, update_id DESC) = 1)
SELECT coalesce(d.reading_id, w.reading_id) AS reading_id, d.reading_guid,
       CASE WHEN w.reading_id IS NOT NULL THEN w.update_ts ELSE d.reading_timestamp END AS reading_timestamp,
       CASE WHEN w.reading_id IS NOT NULL THEN w.reading_value ELSE d.reading_value END AS reading_value,
       CASE WHEN w.reading_id IS NOT NULL THEN w.reading_description ELSE d.reading_description END AS reading_description,
       d.sensor_id
FROM db_readings d FULL JOIN w USING (reading_id)
