-- Each subject's alerts, cut wherever more than six batches lie between two.
marked AS (
    SELECT *, batch_id - lag(batch_id) OVER (PARTITION BY alert_type, entity ORDER BY batch_id) > 6 AS after_pause FROM stored
),
incidents AS (
    SELECT alert_type, entity, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
           min(alert_time) AS started_at, max(alert_time) AS ended_at, count(*) AS alerts,
           count(*) FILTER (severity = 'HIGH') AS high_alerts, max(error_rate) AS peak_rate
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY alert_type, entity ORDER BY batch_id) AS incident FROM marked
    )
    GROUP BY alert_type, entity, incident
)
