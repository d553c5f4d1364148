WITH held AS (
    SELECT sensor_id, effective_ts, max(rule_id) AS rule_id, arg_max(threshold, rule_id) AS threshold
    FROM threshold_rules GROUP BY ALL)
SELECT sensor_id, rule_id, threshold, effective_ts AS valid_from,
       lead(effective_ts) OVER w AS valid_to, lag(threshold, 1, 4.0) OVER w AS previous_threshold
FROM held WINDOW w AS (PARTITION BY sensor_id ORDER BY effective_ts)
