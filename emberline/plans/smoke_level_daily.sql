WITH s AS (SELECT DISTINCT * FROM smoke_samples WHERE smoke_value IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN smoke_value <= 3 THEN 'Low' WHEN smoke_value <= 6 THEN 'Medium' ELSE 'High' END AS level,
       count(*)::BIGINT AS n
FROM s GROUP BY ALL
