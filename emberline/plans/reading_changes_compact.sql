SELECT reading_id, update_id, reading_value, reading_description, update_ts
FROM (SELECT DISTINCT * FROM reading_updates)
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY update_ts DESC, update_id DESC) = 1
