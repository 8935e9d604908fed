WITH $parsed,
daily AS (
    SELECT url, day, count(*) AS total, count(*) FILTER (is_error) AS errors, errors / total AS error_rate
    FROM requests GROUP BY url, day HAVING total >= 5
),
compared AS (
    SELECT today.url, today.day, today.total, today.error_rate, yesterday.total AS previous_total,
           yesterday.error_rate AS previous_rate, (today.errors + yesterday.errors) / (today.total + yesterday.total) AS pooled
    FROM daily AS today JOIN daily AS yesterday ON yesterday.url = today.url AND yesterday.day = today.day - 1
)
SELECT * EXCLUDE (pooled),
       (error_rate - previous_rate) / sqrt(pooled * (1 - pooled) * (1 / total + 1 / previous_total)) AS z_score
FROM compared WHERE pooled > 0 AND pooled < 1 AND z_score > 2.33
