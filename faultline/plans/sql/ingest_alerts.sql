WITH $alerts
SELECT record_partition, record_offset, coalesce(outcome, 'invalid') AS outcome,
       alert_time, batch_id, alert_type, entity, severity, error_rate, threshold, total_requests
FROM alert_documents LEFT JOIN valid_alerts USING (record_partition, record_offset)
