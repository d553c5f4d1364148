WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
p AS (SELECT sensor_id, temperature, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS previous FROM v),
t AS (SELECT threshold FROM threshold_rules UNION SELECT 4.0)
SELECT sensor_id, threshold,
       count(CASE WHEN previous > 0 AND temperature / previous > threshold THEN 1 END) AS n_alerts
FROM p CROSS JOIN t GROUP BY ALL
