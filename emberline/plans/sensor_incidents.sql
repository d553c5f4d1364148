WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS previous FROM v),
m AS (SELECT *, temperature < 32 AS freezing, temperature > 100 AS hot,
             coalesce(CASE WHEN previous > 0 THEN temperature / previous > 1.1 END, false) AS spike FROM p),
a AS (SELECT *, lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS last_ts FROM m WHERE freezing OR hot OR spike),
i AS (SELECT *, sum(CASE WHEN event_ts - last_ts <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY sensor_id ORDER BY event_ts, reading_id) AS incident FROM a)
SELECT sensor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_alerts, count_if(freezing) AS n_freezing,
       count_if(hot) AS n_hot, count_if(spike) AS n_spike, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM i GROUP BY sensor_id, incident
