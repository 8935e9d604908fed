WITH $rules, $versions,
entries AS (
    SELECT *, document -> format('/metadata/top_error_{}s/{}', dimension, rank - 1) AS entry
    FROM (
        SELECT *, unnest([1, 2, 3]) AS rank
        FROM (SELECT version_id, document, unnest(['ip', 'url']) AS dimension FROM documents WHERE state = 'loaded')
    )
)
SELECT version_id, dimension, rank,
       CASE WHEN json_type(entry -> dimension) = 'VARCHAR' THEN entry ->> dimension END AS entity,
       CASE WHEN json_type(entry, '/error_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(entry ->> 'error_rate' AS DOUBLE) END AS error_rate,
       CASE WHEN json_type(entry, '/total_requests') LIKE '%INT'
            THEN try_cast(entry ->> 'total_requests' AS BIGINT) END AS total_requests,
       printf('- %s: %.1f%% (%d req)', entity, error_rate * 100, total_requests) AS report_line
FROM entries WHERE entry IS NOT NULL
