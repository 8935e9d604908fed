WITH $parsed, $checks,
scopes AS (SELECT DISTINCT period_start AS scope FROM requests),
history AS (SELECT *, period_start + INTERVAL 30 MINUTE AS scope FROM entity_requests),
$calibrated
SELECT batch_id, alert_type, entity, total_requests, error_rate, threshold,
       if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, make_timestamp(batch_id * 10000000)) AS scope FROM checks)
JOIN calibrated USING (scope, dimension)
WHERE error_rate > threshold + 1e-9
