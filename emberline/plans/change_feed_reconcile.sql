WITH u AS (SELECT DISTINCT * FROM reading_updates),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY update_ts DESC, update_id DESC) = 1)
SELECT l.reading_id, CASE WHEN d.reading_id IS NULL THEN 'missing' WHEN d.reading_timestamp < l.update_ts THEN 'behind' ELSE 'overwritten' END AS status,
       l.update_id, l.update_ts,
       CASE WHEN d.reading_id IS NOT NULL THEN d.reading_value IS DISTINCT FROM l.reading_value END AS value_differs,
       CASE WHEN d.reading_id IS NOT NULL THEN d.reading_description IS DISTINCT FROM l.reading_description END AS description_differs,
       (SELECT count(*) FROM u WHERE u.reading_id = l.reading_id AND (d.reading_id IS NULL OR u.update_ts > d.reading_timestamp)) AS n_pending
FROM latest l LEFT JOIN db_readings d USING (reading_id)
WHERE d.reading_id IS NULL OR d.reading_value IS DISTINCT FROM l.reading_value OR d.reading_description IS DISTINCT FROM l.reading_description
