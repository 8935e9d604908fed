WITH $parsed
SELECT record_partition, record_offset, ip, url, record_time AS failed_at,
       (
           SELECT min(retry.record_time) FROM requests AS retry
           WHERE NOT retry.is_error AND retry.ip = failure.ip AND retry.method = failure.method AND retry.url = failure.url
             AND retry.record_time > failure.record_time AND retry.record_time <= failure.record_time + INTERVAL 60 SECOND
       ) AS recovered_at
FROM distinct_requests AS failure
WHERE status >= 500 AND ip <> '' AND url <> ''
