-- Every request once for the site, its client and its URL, and their totals over all history.
$rules,
entity_requests AS (
    SELECT * FROM (
        SELECT *, 'global' AS dimension, '' AS entity FROM requests
        UNION ALL SELECT *, 'ip', ip FROM requests
        UNION ALL SELECT *, 'url', url FROM requests
    ) JOIN rules USING (dimension)
),
entity_totals AS (
    SELECT dimension, entity, count(*) AS total, count(*) FILTER (is_error) AS errors, errors / total AS error_rate
    FROM entity_requests GROUP BY dimension, entity
),
entities AS (SELECT * FROM entity_totals JOIN rules USING (dimension))
