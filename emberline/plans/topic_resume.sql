WITH c(topic, "partition", nxt) AS (VALUES ('posts', 0, 20), ('posts', 1, 20), ('posts', 2, 20), ('posts', 3, 20),
                                          ('post_deletes', 0, 2))
SELECT l.topic, l."partition", l."offset", l.msg_key, l.value, l.log_ts
FROM post_log l LEFT JOIN c USING (topic, "partition") WHERE l."offset" >= coalesce(c.nxt, 0)
