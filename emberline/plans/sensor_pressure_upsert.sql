SELECT sensor_num, arg_max(pressure, (updated_ts, update_id)) AS pressure, max(updated_ts) AS updated_ts,
       arg_max(update_id, (updated_ts, update_id)) AS update_id
FROM pressure_updates WHERE sensor_num IS NOT NULL GROUP BY sensor_num
