WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1),
w AS (SELECT epoch_us(log_ts) // 1000000 AS s,
             unnest(regexp_split_to_array(json_extract_string(value, '$.text'), '[ \t\n\r\f\v]+')) AS word FROM f),
e AS (SELECT word, s + k AS e FROM w, range(1, 6) r(k) WHERE word <> '')
SELECT word, make_timestamp(e * 1000000) AS window_end, count(*)::BIGINT AS count FROM e GROUP BY ALL
