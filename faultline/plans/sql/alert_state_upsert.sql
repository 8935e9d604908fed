WITH $alerts
SELECT alert_type, entity, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       arg_max(alert_time, batch_id) AS last_alert_time, arg_max(severity, batch_id) AS last_severity,
       arg_max(error_rate, batch_id) AS last_error_rate, count(*) AS alerts
FROM stored GROUP BY alert_type, entity
