WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT reading_id, sensor_id, source_task,
       count(*) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS key_n,
       count(*) OVER (PARTITION BY source_task ORDER BY arrival_ts, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS shard_n
FROM v WHERE temperature > 60.0
