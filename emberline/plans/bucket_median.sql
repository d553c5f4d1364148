SELECT sensor_num, make_timestamp(epoch_us(updated_ts) // 3600000000 * 3600000000) AS bucket,
       median(pressure::DOUBLE) AS median_pressure, count(*)::BIGINT AS n
FROM pressure_updates WHERE sensor_num IS NOT NULL AND pressure IS NOT NULL GROUP BY ALL
