WITH $parsed
SELECT date_trunc('minute', record_time) - to_minutes(back) AS window_start, alert_type, entity,
       count(*) AS total_requests, count(*) FILTER (is_error) / count(*) AS error_rate,
       if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
FROM (SELECT *, unnest(range(5)) AS back FROM entity_requests WHERE dimension <> 'global')
GROUP BY window_start, alert_type, entity, fewest, default_threshold, high_above
HAVING total_requests >= fewest AND error_rate > default_threshold
