WITH $parsed
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY error_rate DESC, entity)::INT AS rank,
       entity, total AS total_requests, errors, error_rate
FROM entities
WHERE dimension <> 'global' AND total >= fewest_to_learn AND errors > 0
QUALIFY rank <= 5
