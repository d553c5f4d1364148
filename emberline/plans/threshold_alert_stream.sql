WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS previous FROM v),
t AS (SELECT p.*, coalesce((SELECT arg_max(r.threshold, (r.effective_ts, r.rule_id)) FROM threshold_rules r
                            WHERE r.sensor_id = p.sensor_id AND r.effective_ts <= p.event_ts), 4.0) AS threshold FROM p)
SELECT sensor_id, reading_id, event_ts, temperature, previous, threshold FROM t
WHERE previous > 0 AND temperature / previous > threshold
