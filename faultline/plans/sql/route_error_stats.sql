WITH $parsed,
$routes
SELECT route, count(*) AS urls, sum(url_total)::BIGINT AS total, sum(url_errors)::BIGINT AS errors,
       errors / total AS error_rate, sum(if(url_total < 3, url_errors, 0))::BIGINT AS rare_url_errors
FROM routes GROUP BY route
