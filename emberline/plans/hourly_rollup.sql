WITH v AS (SELECT DISTINCT * FROM sensor_readings
           WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
m AS (SELECT sensor_id, epoch_us(event_ts) // 5000000 * 5000000 AS ws, avg(temperature) AS mean
      FROM v GROUP BY ALL)
SELECT sensor_id, make_timestamp(ws // 3600000000 * 3600000000) AS bucket,
       avg(mean) AS mean_temp, count(*)::BIGINT AS n_windows
FROM m GROUP BY ALL
