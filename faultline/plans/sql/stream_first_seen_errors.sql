WITH $parsed,
firsts AS (
    SELECT url, status, min(record_time) AS first_seen,
           first(ip ORDER BY record_time, record_partition, record_offset) AS first_ip
    FROM requests WHERE is_error AND url <> '' GROUP BY url, status
)
SELECT *, EXISTS (FROM requests WHERE requests.url = firsts.url AND NOT is_error AND record_time < first_seen) AS worked_before
FROM firsts
