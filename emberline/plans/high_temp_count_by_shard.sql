WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT source_task, reading_id,
       count(*) OVER (PARTITION BY source_task ORDER BY arrival_ts, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM v WHERE temperature > 30.0
