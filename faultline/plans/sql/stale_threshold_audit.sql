WITH $alerts, $rules, $versions,
in_force AS (
    SELECT alert_type, saved_at, max(version_id) AS version_id, arg_max(threshold, version_id) AS saved_threshold
    FROM versions GROUP BY alert_type, saved_at
)
SELECT version_id, stored.alert_type, saved_threshold, count(*) AS alerts,
       count(*) FILTER (abs(threshold - saved_threshold) > 1e-9) AS stale_alerts,
       max(alert_time) FILTER (abs(threshold - saved_threshold) > 1e-9) AS last_stale_at,
       count(*) FILTER (error_rate <= saved_threshold) AS needless_alerts
FROM stored ASOF JOIN in_force ON stored.alert_type = in_force.alert_type AND alert_time >= saved_at
GROUP BY ALL
