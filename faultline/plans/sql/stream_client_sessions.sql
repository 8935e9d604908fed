WITH $parsed,
marked AS (
    SELECT *, row_number() OVER visits AS place, record_time > lag(record_time) OVER visits + INTERVAL 30 MINUTE AS after_pause
    FROM distinct_requests WHERE ip <> ''
    WINDOW visits AS (PARTITION BY ip ORDER BY record_time, record_partition, record_offset)
)
SELECT ip, min(record_time) AS started_at, max(record_time) AS ended_at, count(*) AS requests,
       count(*) FILTER (is_error) AS errors, arg_max(is_error, place) AS ended_in_error
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY place) AS visit FROM marked)
GROUP BY ip, visit
