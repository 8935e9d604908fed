WITH $parsed,
scopes AS (SELECT DISTINCT day AS scope FROM requests),
history AS (SELECT * FROM entity_requests JOIN scopes ON day < scope),
$calibrated,
daily AS (
    SELECT day AS scope, dimension, count(*) AS total, count(*) FILTER (is_error) / count(*) AS error_rate
    FROM entity_requests GROUP BY day, dimension, entity, fewest HAVING total >= fewest
)
SELECT scope AS day,
       max(threshold) FILTER (dimension = 'global') AS global_threshold,
       max(threshold) FILTER (dimension = 'ip') AS ip_threshold,
       max(threshold) FILTER (dimension = 'url') AS url_threshold,
       max(total) FILTER (dimension = 'global') AS total_requests,
       count(*) FILTER (dimension = 'global' AND error_rate > threshold + 1e-9) > 0 AS global_alert,
       count(*) FILTER (dimension = 'ip' AND error_rate > threshold + 1e-9) AS ip_alerts,
       count(*) FILTER (dimension = 'url' AND error_rate > threshold + 1e-9) AS url_alerts
FROM calibrated LEFT JOIN daily USING (scope, dimension)
GROUP BY scope
