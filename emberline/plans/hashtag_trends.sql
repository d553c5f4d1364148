WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1),
w AS (SELECT epoch_us(log_ts) // 3600000000 * 3600000000 AS b,
             unnest(regexp_split_to_array(json_extract_string(value, '$.text'), '[ \t\n\r\f\v]+')) AS piece FROM f),
t AS (SELECT b, '#' || regexp_replace(lower(substr(piece, 2)), '[^\p{L}\p{Nd}]+$', '') AS hashtag
      FROM w WHERE starts_with(piece, '#')),
c AS (SELECT b, hashtag, count(*)::BIGINT AS n FROM t WHERE hashtag <> '#' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY b ORDER BY n DESC, hashtag) AS rank FROM c)
SELECT make_timestamp(b) AS bucket, rank::INTEGER AS rank, hashtag, n FROM r WHERE rank <= 5
