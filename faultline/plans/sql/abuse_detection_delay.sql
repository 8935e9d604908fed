WITH $parsed,
$checks,
$default_alerts,
abusers AS (
    SELECT ip FROM client_labels WHERE abusive IN (0, 1) GROUP BY ip HAVING arg_max(abusive, (labeled_at, label_id)) = 1
),
detections AS (
    SELECT entity AS ip, min(batch_id) AS detected_in FROM default_alerts WHERE alert_type = 'IP_ERROR_RATE' GROUP BY ip
)
SELECT ip, count(*) AS requests, count(*) FILTER (is_error) AS errors, min(batch_id) AS first_batch_id,
       10 * (detected_in + 1 - min(batch_id)) AS seconds_to_alert,
       count(*) FILTER (batch_id <= coalesce(detected_in, batch_id)) AS requests_unnoticed
FROM requests JOIN abusers USING (ip) LEFT JOIN detections USING (ip)
GROUP BY ip, detected_in
