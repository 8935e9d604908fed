WITH $parsed,
candidates AS (
    SELECT period_start, url, count(*) AS total_requests, count(*) FILTER (is_error) / count(*) AS error_rate
    FROM requests GROUP BY period_start, url HAVING total_requests >= 5 AND error_rate > 0
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY error_rate DESC, url)::INT AS rank,
       url, total_requests, error_rate
FROM candidates QUALIFY rank <= 5
