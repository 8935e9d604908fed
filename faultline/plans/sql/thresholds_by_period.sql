WITH $parsed,
scopes AS (SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 30 MINUTE)) AS scope FROM parsed),
history AS (SELECT *, period_start AS scope FROM entity_requests),
$calibrated,
volumes AS (SELECT period_start AS scope, count(status) AS total FROM parsed GROUP BY scope)
SELECT scope AS period_start, coalesce(total, 0) AS total_logs_analyzed,
       CASE WHEN total >= 100 THEN 'percentile_99' WHEN total >= 0 THEN 'insufficient_data' ELSE 'default_values' END AS method,
       max(threshold) FILTER (dimension = 'global') AS global_threshold,
       max(threshold) FILTER (dimension = 'ip') AS ip_threshold,
       max(threshold) FILTER (dimension = 'url') AS url_threshold
FROM calibrated LEFT JOIN volumes USING (scope)
GROUP BY scope, total
