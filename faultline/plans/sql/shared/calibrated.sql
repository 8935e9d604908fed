-- Unrounded thresholds for each scope in "scopes", from the entity requests in "history".
history_rates AS (
    SELECT scope, dimension, count(*) AS total, count(*) FILTER (is_error) / count(*) AS error_rate
    FROM history GROUP BY scope, dimension, entity, fewest_to_learn HAVING total >= fewest_to_learn
),
estimates AS (
    SELECT scope, dimension, if(dimension = 'global', 0.2 * max(error_rate), quantile_cont(error_rate, 0.99)) AS estimate
    FROM history_rates
    WHERE scope IN (SELECT scope FROM history_rates WHERE dimension = 'global')
    GROUP BY scope, dimension
),
calibrated AS (
    SELECT scope, dimension, if(estimate IS NULL, default_threshold, greatest(estimate, threshold_floor)) AS threshold,
           round_even(threshold * 1000, 0) / 1000 AS saved_threshold
    FROM (SELECT scope, unnest(['global', 'ip', 'url']) AS dimension FROM scopes)
    JOIN rules USING (dimension) LEFT JOIN estimates USING (scope, dimension)
)
