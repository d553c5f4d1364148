WITH d AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL),
p AS (SELECT sensor_num, arg_max(pressure, (updated_ts, update_id)) AS pressure
      FROM pressure_updates WHERE sensor_num IS NOT NULL GROUP BY sensor_num)
SELECT d.reading_id, d.sensor_id, d.event_ts, d.temperature, s.model, s.managed_by, p.pressure
FROM d LEFT JOIN sensors s USING (sensor_id) LEFT JOIN p ON p.sensor_num = s.sensor_num::DOUBLE
