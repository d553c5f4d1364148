WITH o AS (
  SELECT json_extract(value, '$.id')::BIGINT AS id, 'put' AS op, value AS doc, log_ts, "partition", "offset", topic
  FROM post_log WHERE topic = 'posts' AND json_valid(value) AND json_type(value, '$.id') IN ('UBIGINT', 'BIGINT')
  UNION ALL
  SELECT json_extract(value, '$.delete.status.id')::BIGINT, 'delete', NULL, log_ts, "partition", "offset", topic
  FROM post_log WHERE topic = 'post_deletes' AND json_valid(value)
                  AND json_extract(value, '$.delete.status.id')::BIGINT IS NOT NULL),
l AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, "partition" DESC, "offset" DESC, topic DESC) = 1)
SELECT id, doc FROM l WHERE op = 'put'
