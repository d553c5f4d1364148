WITH v AS (SELECT *, event_ts::DATE AS day, hour(event_ts) AS hour FROM (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0)),
hours AS (SELECT DISTINCT sensor_id, day, hour FROM v),
b AS (SELECT h.sensor_id, h.day, h.hour, avg(temperature) AS expected, stddev_samp(temperature) AS spread, count(*) AS n_baseline
      FROM hours h JOIN v ON v.sensor_id = h.sensor_id AND v.hour = h.hour AND v.day BETWEEN h.day - 7 AND h.day - 1
      GROUP BY ALL HAVING count(*) >= 10 AND min(temperature) < max(temperature))
SELECT sensor_id, reading_id, event_ts, temperature, expected, spread, n_baseline
FROM v JOIN b USING (sensor_id, day, hour) WHERE abs(temperature - expected) > 3 * spread
