WITH $parsed
SELECT date_trunc('minute', line_time) AS minute_start, count(*) AS total, count(*) FILTER (is_error) AS errors,
       errors / total AS error_rate,
       CASE WHEN error_rate > 0.3 THEN 'HIGH' WHEN error_rate > 0.1 THEN 'MEDIUM' ELSE 'OK' END AS level
FROM requests
WHERE record_time BETWEEN line_time - INTERVAL 600 SECOND AND line_time + INTERVAL 600 SECOND
GROUP BY minute_start
