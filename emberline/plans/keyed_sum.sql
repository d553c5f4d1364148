WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)
SELECT sensor_id, sum(temperature) AS sum_temp, count(*)::BIGINT AS n FROM v GROUP BY ALL
