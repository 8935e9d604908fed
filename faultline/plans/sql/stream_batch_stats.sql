WITH $parsed, $checks, $default_alerts
SELECT batch_id, count(*) AS records, count(status) AS requests, count(*) FILTER (is_error) AS errors,
       if(requests = 0, 0, errors / requests) AS error_rate,
       (SELECT count(*) FROM default_alerts WHERE default_alerts.batch_id = parsed.batch_id) AS alerts
FROM parsed GROUP BY batch_id
