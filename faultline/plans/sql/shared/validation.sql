-- The thresholds of all history, and the alerts they raise on it taken as one batch.
scopes AS (SELECT 0 AS scope),
history AS (SELECT *, 0 AS scope FROM entity_requests),
$calibrated,
alerting AS (
    SELECT dimension FROM entities JOIN calibrated USING (dimension) WHERE total >= fewest AND error_rate > saved_threshold
),
validation AS (
    SELECT (SELECT saved_threshold FROM calibrated WHERE dimension = 'global') AS global_threshold,
           (SELECT saved_threshold FROM calibrated WHERE dimension = 'ip') AS ip_threshold,
           (SELECT saved_threshold FROM calibrated WHERE dimension = 'url') AS url_threshold,
           (SELECT count(*) FROM requests) AS total_requests,
           count(*) FILTER (dimension = 'global') > 0 AS global_alert,
           count(*) FILTER (dimension = 'ip') AS ip_alerts,
           count(*) FILTER (dimension = 'url') AS url_alerts,
           count(*) AS total_alerts,
           100 * count(*) / greatest((SELECT count(*) FROM requests) / 100, 1) AS alert_rate_pct
    FROM alerting
    HAVING EXISTS (FROM requests)
)
