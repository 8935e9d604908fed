WITH $parsed,
marked AS (
    SELECT *, coalesce(lag(record_time) OVER arrivals >= record_time - INTERVAL 600 SECOND, false) AS is_copy
    FROM distinct_requests
    WINDOW arrivals AS (PARTITION BY record_value ORDER BY record_time, record_partition, record_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_copy) OVER arrivals AS chain
    FROM marked
    WINDOW arrivals AS (PARTITION BY record_value ORDER BY record_time, record_partition, record_offset)
)
SELECT record_partition, record_offset, record_time, status, count(*) OVER (PARTITION BY record_value, chain) - 1 AS copies
FROM numbered QUALIFY NOT is_copy
