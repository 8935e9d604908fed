WITH $parsed,
period_rates AS (
    SELECT url, if(count(*) >= 5, count(*) FILTER (is_error) / count(*), NULL) AS error_rate
    FROM requests GROUP BY url, period_start
)
SELECT url, count(error_rate) AS periods, quantile_cont(error_rate, 0.99) AS p99_rate,
       if(periods = 0, 0.5, greatest(p99_rate, 0.3)) AS threshold
FROM period_rates GROUP BY url
