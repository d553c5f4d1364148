WITH d AS (SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value(event_ts) AS event_ts,
                  any_value(arrival_ts) AS arrival_ts, any_value(temperature) AS temperature, count(*) AS copies
           FROM sensor_readings GROUP BY reading_id)
SELECT sensor_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(copies)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_readings,
       count(*) FILTER (WHERE temperature IS NULL)::BIGINT AS n_null_temp,
       count(*) FILTER (WHERE temperature = -999.0)::BIGINT AS n_error_temp,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 5000000)::BIGINT AS n_late,
       max((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6)::DOUBLE AS max_delay_seconds
FROM d GROUP BY ALL
