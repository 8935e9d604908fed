WITH $parsed, $checks,
levels AS (
    SELECT *, CASE WHEN error_rate > high_above THEN 'HIGH' WHEN error_rate > default_threshold THEN 'MEDIUM' ELSE 'OK' END AS level
    FROM checks
)
SELECT alert_type, entity, batch_id,
       lag(level, 1, 'OK') OVER (PARTITION BY alert_type, entity ORDER BY batch_id) AS previous_level, level, error_rate
FROM levels QUALIFY level <> previous_level
