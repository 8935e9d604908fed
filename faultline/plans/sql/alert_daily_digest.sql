WITH $alerts,
dated AS (
    SELECT *, alert_time::DATE AS day, min(day) OVER (PARTITION BY alert_type, entity) AS first_day,
           count(*) OVER (PARTITION BY day, alert_type, entity) AS own_alerts
    FROM stored
)
SELECT day, alert_type, count(*) AS alerts, count(*) FILTER (severity = 'HIGH') AS high_alerts,
       count(DISTINCT entity) AS entities, count(DISTINCT entity) FILTER (day = first_day) AS new_entities,
       first(entity ORDER BY own_alerts DESC, entity) AS noisiest_entity, max(own_alerts) AS noisiest_alerts
FROM dated GROUP BY day, alert_type
