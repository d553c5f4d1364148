WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1),
d AS (SELECT json_extract(value, '$.delete.status.id')::BIGINT AS id,
              json_extract(value, '$.delete.status.user_id')::BIGINT AS user_id, log_ts, "partition", "offset"
       FROM post_log WHERE topic = 'post_deletes' AND json_valid(value)),
n AS (SELECT * FROM d WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1),
a AS (SELECT json_extract(value, '$.user.id')::BIGINT AS user_id, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS n_posts FROM f WHERE json_extract(value, '$.user.id')::BIGINT IS NOT NULL GROUP BY ALL),
b AS (SELECT user_id, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_deleted FROM n
      WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.day, b.day) AS day,
       coalesce(n_posts, 0)::BIGINT AS n_posts, coalesce(n_deleted, 0)::BIGINT AS n_deleted
FROM a FULL JOIN b ON a.user_id = b.user_id AND a.day = b.day
