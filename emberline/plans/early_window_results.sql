WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature <> -999.0),
w AS (SELECT sensor_id, epoch_us(event_ts) AS us, temperature,
             (epoch_us(event_ts) // 10000000 + 1) * 10000000 AS e FROM v),
m AS (SELECT sensor_id, e, min(us) AS m FROM w GROUP BY ALL),
f AS (SELECT sensor_id, e, (m // 1000000 + 1) * 1000000 + i * 1000000 AS f
      FROM m, LATERAL (SELECT unnest(range(0, ((e - (m // 1000000 + 1) * 1000000) // 1000000) + 1)) AS i))
SELECT f.sensor_id, make_timestamp(f.e) AS window_end, make_timestamp(f.f) AS fire_ts,
       count(*)::BIGINT AS n, avg(w.temperature) AS avg_temp, f.f = f.e AS is_final
FROM f JOIN w ON w.sensor_id = f.sensor_id AND w.e = f.e AND w.us < f.f
GROUP BY f.sensor_id, f.e, f.f
