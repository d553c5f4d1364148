WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
r AS (SELECT *, max(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
      FROM v)
SELECT reading_id, sensor_id, event_ts, max_temp,
       (SELECT min(v2.event_ts) FROM v v2
         WHERE v2.sensor_id = r.sensor_id AND v2.temperature = r.max_temp
           AND (v2.event_ts, v2.reading_id) <= (r.event_ts, r.reading_id)) AS max_ts
FROM r
