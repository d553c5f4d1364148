WITH p AS (SELECT update_id, sensor_num, updated_ts, pressure,
                  lag(pressure) OVER (PARTITION BY sensor_num ORDER BY updated_ts, update_id) AS previous
           FROM pressure_updates WHERE sensor_num IS NOT NULL)
SELECT update_id, sensor_num, updated_ts, pressure, previous,
       (pressure - previous)::DECIMAL(16,5) AS delta FROM p
