WITH $parsed
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS records,
       count(*) FILTER (record_value IS NULL) AS null_values,
       count(*) FILTER (record_value IS NOT NULL AND status IS NULL) AS no_status,
       count(status) AS requests,
       count(status) FILTER (ip = '') AS empty_ip,
       count(status) FILTER (url = '') AS empty_url,
       count(status) FILTER (size IS NULL) AS null_size,
       count(status) FILTER (line_time IS NULL) AS unreadable_time,
       count(*) - count(DISTINCT (record_partition, record_offset)) AS repeated_rows
FROM parsed GROUP BY hour_start
