WITH $parsed
SELECT dimension, entity, count(*) AS total, count(*) FILTER (is_error) AS errors,
       min(record_time) AS first_seen, max(record_time) AS last_seen, count(DISTINCT day) AS active_days
FROM entity_requests WHERE dimension <> 'global' GROUP BY dimension, entity
