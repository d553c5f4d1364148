WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1)
SELECT id, json_extract_string(value, '$.text') AS text, json_extract_string(value, '$.created_at') AS created_at,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '-?[0-9]+')
            THEN json_extract_string(value, '$.timestamp_ms')::BIGINT END AS timestamp_ms
FROM f
