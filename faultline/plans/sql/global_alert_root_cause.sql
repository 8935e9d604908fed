WITH $parsed,
urls AS (SELECT batch_id, url, count(*) AS total_requests, count(*) FILTER (is_error) AS errors FROM requests GROUP BY ALL)
SELECT batch_id, url, row_number() OVER remaining::INT AS rank, total_requests, errors
FROM urls
WINDOW remaining AS (
    PARTITION BY batch_id ORDER BY 10 * errors - total_requests DESC, url ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
QUALIFY sum(errors) OVER remaining / sum(total_requests) OVER remaining > 0.1
