WITH $parsed, $checks,
ranked AS (
    SELECT alert_type, error_rate, count(*) OVER (PARTITION BY alert_type) AS checks,
           rank() OVER (PARTITION BY alert_type ORDER BY error_rate DESC) - 1 AS above
    FROM checks
)
SELECT alert_type, budget_pct, checks, min(error_rate) AS threshold, arg_min(above, error_rate) AS alerts
FROM (SELECT *, unnest([1, 5, 10, 25]) AS budget_pct FROM ranked)
WHERE 100 * above <= budget_pct * checks
GROUP BY alert_type, budget_pct, checks
