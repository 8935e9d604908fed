WITH $parsed, $checks, $default_alerts
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY alert_type, error_rate DESC, entity)::INT AS position
FROM default_alerts
