WITH $parsed
SELECT day, CASE WHEN status IS NOT NULL THEN 'stored' WHEN record_value IS NULL THEN 'null_value' ELSE 'no_status' END AS outcome,
       count(*) AS records, count(*) FILTER (is_error) AS errors,
       count(DISTINCT ip) FILTER (status IS NOT NULL) AS ips, count(DISTINCT url) FILTER (status IS NOT NULL) AS urls,
       coalesce(sum(size) FILTER (status IS NOT NULL), 0)::BIGINT AS size_sum
FROM (SELECT DISTINCT * FROM parsed)
GROUP BY day, outcome
