WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1)
SELECT id, CAST(id AS VARCHAR) AS msg_key, value FROM f
WHERE list_has_any(regexp_split_to_array(lower(json_extract_string(value, '$.text')), '[^\p{L}\p{Nd}]+'),
                   ['thermal', 'outage'])
