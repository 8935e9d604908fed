WITH $parsed
SELECT coalesce(day::VARCHAR, '*') AS day, coalesce(method, '*') AS method, coalesce(status::VARCHAR, '*') AS status,
       count(*) AS total, count(*) FILTER (is_error) AS errors, errors / total AS error_rate,
       coalesce(sum(size), 0)::BIGINT AS size_sum
FROM requests GROUP BY CUBE (requests.day, requests.method, requests.status) HAVING total > 0
