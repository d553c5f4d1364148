WITH names AS (
  SELECT 'sensors' AS t, sensor_id AS stored, NULL AS reading_id, NULL AS event_ts FROM sensors
  UNION ALL SELECT DISTINCT 'readings', sensor_id, reading_id, event_ts FROM sensor_readings
  UNION ALL SELECT 'rules', sensor_id, NULL, NULL FROM threshold_rules
  UNION ALL SELECT 'switches', sensor_id, NULL, NULL FROM filter_switches
  UNION ALL SELECT 'pressure', 'sensor_' || sensor_num::BIGINT, NULL, NULL FROM pressure_updates WHERE sensor_num = floor(sensor_num)),
s AS (SELECT *, translate(trim(stored, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor FROM names WHERE stored IS NOT NULL)
SELECT sensor, bool_or(t = 'sensors') AS registered, count_if(t = 'readings') AS n_readings,
       count_if(t = 'readings' AND stored <> sensor) AS n_misspelt, max(event_ts) AS last_event_ts, count_if(t = 'rules') AS n_rules,
       count_if(t = 'switches') AS n_switches, count_if(t = 'pressure') AS n_pressure_updates
FROM s GROUP BY sensor
