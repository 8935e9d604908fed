WITH $parsed, $checks, $versions,
in_force AS (
    SELECT dimension, saved_at, arg_max(threshold, version_id) AS saved FROM versions GROUP BY dimension, saved_at
)
SELECT batch_id, alert_type, entity, total_requests, error_rate, coalesce(saved, default_threshold) AS threshold,
       if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
FROM checks
ASOF LEFT JOIN in_force ON checks.dimension = in_force.dimension AND make_timestamp(batch_id * 10000000) >= saved_at
WHERE error_rate > threshold
