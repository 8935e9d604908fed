WITH $parsed, $checks, $versions
SELECT version_id, versions.alert_type, threshold, count(batch_id) AS alerts,
       count(*) FILTER (error_rate > high_above) AS high_alerts, count(DISTINCT batch_id) AS batches
FROM versions LEFT JOIN checks ON checks.dimension = versions.dimension AND error_rate > threshold
GROUP BY ALL
