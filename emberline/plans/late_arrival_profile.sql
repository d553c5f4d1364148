WITH readings AS (
    SELECT DISTINCT reading_id, source_task, date_trunc('hour', event_ts) AS bucket,
           epoch_us(arrival_ts) - epoch_us(event_ts) AS us
    FROM sensor_readings)
SELECT source_task, bucket, count(*) AS n, count(*) FILTER (us > 5000000) AS n_late, min(us) / 1e6 AS min_delay,
       quantile_disc(us, 0.50) / 1e6 AS p50_delay, quantile_disc(us, 0.95) / 1e6 AS p95_delay,
       quantile_disc(us, 0.99) / 1e6 AS p99_delay, max(us) / 1e6 AS max_delay
FROM readings GROUP BY source_task, bucket
