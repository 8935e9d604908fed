WITH $parsed,
numbered AS (
    SELECT *, row_number() OVER answers AS place, count(*) FILTER (status < 500) OVER answers AS run,
           lead(record_time) OVER answers AS next_time
    FROM distinct_requests WHERE url <> ''
    WINDOW answers AS (PARTITION BY url ORDER BY record_time, record_partition, record_offset)
)
SELECT arg_min(record_partition, place) AS record_partition, arg_min(record_offset, place) AS record_offset, url,
       min(record_time) AS started_at, max(record_time) AS last_error_at, last(next_time ORDER BY place) AS recovered_at,
       count(*) AS failures, count(DISTINCT ip) AS clients
FROM numbered WHERE status >= 500 GROUP BY url, run HAVING failures >= 3
