WITH $alerts, $parsed,
past AS (
    SELECT alert_type, entity, count(*) AS past_alerts FROM stored WHERE alert_type <> 'GLOBAL_ERROR_RATE' GROUP BY ALL
)
SELECT alert_type, entity, past_alerts, coalesce(entities.total, 0) AS total, coalesce(errors, 0) AS errors,
       CASE WHEN entities.total IS NULL THEN 'silent' WHEN entities.total < fewest THEN 'too_few'
            WHEN error_rate > default_threshold THEN 'failing' ELSE 'recovered' END AS state
FROM past LEFT JOIN entities USING (alert_type, entity)
