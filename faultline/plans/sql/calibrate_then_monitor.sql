WITH $parsed, $checks,
scopes AS (SELECT 0 AS scope),
history AS (SELECT *, 0 AS scope FROM entity_requests WHERE day < (SELECT max(day) FROM parsed)),
$calibrated
SELECT batch_id, alert_type, entity, total_requests, error_rate, saved_threshold AS threshold,
       if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
FROM checks JOIN calibrated USING (dimension)
WHERE error_rate > saved_threshold AND make_timestamp(batch_id * 10000000) >= (SELECT max(day) FROM parsed)
