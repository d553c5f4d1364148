WITH d AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
w AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, reading_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm,
             (epoch_us(event_ts) // 10000000 + 1) * 10000000 AS e FROM d),
f AS (SELECT *, CASE WHEN wm IS NULL OR wm < e THEN 'on_time' WHEN wm < e + 5000000 THEN 'late_kept'
                     ELSE 'dropped' END AS fate FROM w),
o AS (SELECT sensor_id, e, count(*) AS n FROM f WHERE fate = 'on_time' GROUP BY ALL),
l AS (SELECT f.sensor_id, f.e, f.reading_id, coalesce(o.n, 0) AS base,
             row_number() OVER (PARTITION BY f.sensor_id, f.e ORDER BY f.arrival_ts, f.reading_id) AS k
      FROM f LEFT JOIN o USING (sensor_id, e) WHERE fate = 'late_kept')
SELECT sensor_id, make_timestamp(e) AS window_end, n::BIGINT AS n, 'first' AS kind, NULL::BIGINT AS reading_id FROM o
UNION ALL
SELECT sensor_id, make_timestamp(e), (base + k)::BIGINT,
       CASE WHEN base = 0 AND k = 1 THEN 'first' ELSE 'update' END, reading_id FROM l
