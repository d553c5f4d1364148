WITH l AS (SELECT topic, "partition", "offset", log_ts FROM post_log
           UNION ALL SELECT topic, "partition", "offset", log_ts FROM customer_frames)
SELECT topic, "partition", count(*)::BIGINT AS n, min("offset") AS first_offset, max("offset") AS last_offset,
       max(log_ts) AS last_log_ts FROM l GROUP BY ALL
