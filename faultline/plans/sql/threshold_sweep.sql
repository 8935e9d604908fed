WITH $parsed, $checks
SELECT alert_type, threshold_pct, count(batch_id) AS checks,
       count(*) FILTER (100 * errors > threshold_pct * total_requests) AS alerts,
       count(DISTINCT entity) FILTER (100 * errors > threshold_pct * total_requests) AS entities
FROM (SELECT alert_type, unnest(range(101))::INT AS threshold_pct FROM rules) LEFT JOIN checks USING (alert_type)
GROUP BY alert_type, threshold_pct
