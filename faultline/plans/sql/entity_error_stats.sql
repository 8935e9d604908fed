WITH $parsed
SELECT dimension, entity, total, errors, error_rate, total >= fewest_to_learn AS qualifies FROM entities
UNION ALL
SELECT 'global', '', 0, 0, 0, false WHERE NOT EXISTS (FROM requests)
