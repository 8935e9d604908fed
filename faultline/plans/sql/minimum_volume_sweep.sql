WITH $parsed,
counts AS (
    SELECT alert_type, count(*) AS total, count(*) FILTER (is_error) AS errors, errors / total > default_threshold AS is_over
    FROM entity_requests WHERE dimension <> 'global' GROUP BY batch_id, alert_type, default_threshold, entity
)
SELECT alert_type, min_requests::INT AS min_requests, count(*) FILTER (total >= min_requests) AS checks,
       count(*) FILTER (total >= min_requests AND is_over) AS alerts,
       sum(if(total >= min_requests AND is_over, errors, 0)) / greatest(sum(errors), 1) AS share_of_errors
FROM (SELECT *, unnest(range(1, 21)) AS min_requests FROM counts)
GROUP BY alert_type, min_requests
