WITH $parsed, $checks, $default_alerts,
failures AS (
    SELECT batch_id, alert_type, entity, status, if(dimension = 'ip', url, ip) AS counterpart
    FROM entity_requests SEMI JOIN default_alerts USING (batch_id, alert_type, entity)
    WHERE is_error AND dimension <> 'global'
),
tallied AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, alert_type, entity, status) AS status_errors,
           count(*) OVER (PARTITION BY batch_id, alert_type, entity, counterpart) AS counterpart_errors
    FROM failures
)
SELECT batch_id, alert_type, entity, count(*) AS errors, first(status ORDER BY status_errors DESC, status) AS top_status,
       count(DISTINCT counterpart) AS counterparts,
       first(counterpart ORDER BY counterpart_errors DESC, counterpart) AS top_counterpart,
       max(counterpart_errors) AS top_counterpart_errors
FROM tallied GROUP BY batch_id, alert_type, entity
