WITH p AS (SELECT *, json_extract(value, '$.id')::BIGINT AS id FROM post_log
           WHERE topic = 'posts' AND json_valid(value) AND json_type(value) = 'OBJECT'
             AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(value, '$.text') = 'VARCHAR'),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1),
d AS (SELECT json_extract(value, '$.delete.status.id')::BIGINT AS id,
              json_extract(value, '$.delete.status.user_id')::BIGINT AS user_id, log_ts, "partition", "offset"
       FROM post_log WHERE topic = 'post_deletes' AND json_valid(value)),
n AS (SELECT * FROM d WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, "partition", "offset") = 1)
SELECT f.id, f.log_ts AS posted_ts, n.log_ts AS deleted_ts,
       (epoch_us(n.log_ts) - epoch_us(f.log_ts)) / 1e6 AS lag_seconds
FROM f JOIN n USING (id)
