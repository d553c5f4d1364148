WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
s AS (SELECT DISTINCT sample_id, ts,
             CASE WHEN smoke_value <= 3 THEN 'Low' WHEN smoke_value <= 6 THEN 'Medium' ELSE 'High' END AS level
      FROM smoke_samples WHERE smoke_value IS NOT NULL),
h AS (SELECT * FROM v WHERE temperature > 100 AND epoch_us(event_ts) > epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - 86400000000 AND epoch_us(event_ts) <= epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00')),
j AS (SELECT h.*, coalesce((SELECT arg_max(level, (s.ts, s.sample_id)) FROM s WHERE s.ts <= h.event_ts), 'Low') AS smoke_level FROM h)
SELECT sensor_id, count(*)::BIGINT AS total FROM j WHERE smoke_level = 'Low' GROUP BY sensor_id
