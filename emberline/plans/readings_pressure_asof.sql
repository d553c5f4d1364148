WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
r AS (SELECT v.*, s.sensor_num::DOUBLE AS num FROM v LEFT JOIN sensors s USING (sensor_id)),
m AS (SELECT r.*, (SELECT arg_max((u.pressure, u.updated_ts), (u.updated_ts, u.update_id)) FROM pressure_updates u
                   WHERE u.sensor_num = r.num AND u.updated_ts <= r.event_ts) AS hit FROM r)
SELECT reading_id, sensor_id, event_ts, temperature, hit[1] AS pressure, hit[2] AS pressure_ts FROM m
