SELECT topic, "partition", "offset", msg_key, value, log_ts FROM post_log
WHERE topic = 'posts' AND "partition" = 0 AND "offset" >= 15 ORDER BY "offset" LIMIT 5
