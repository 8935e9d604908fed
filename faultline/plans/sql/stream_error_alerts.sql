WITH $parsed, $checks, $versions,
latest AS (SELECT dimension, arg_max(threshold, (saved_at, version_id)) AS saved FROM versions GROUP BY dimension)
SELECT batch_id, alert_type, entity, total_requests, error_rate, coalesce(saved, default_threshold) AS threshold,
       if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
FROM checks LEFT JOIN latest USING (dimension)
WHERE error_rate > threshold
