default_alerts AS (
    SELECT batch_id, alert_type, entity, total_requests, error_rate, default_threshold AS threshold,
           if(error_rate > high_above, 'HIGH', 'MEDIUM') AS severity
    FROM checks WHERE error_rate > default_threshold
)
