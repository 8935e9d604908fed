WITH $parsed,
priors AS (
    SELECT dimension, avg(error_rate) AS mean, var_pop(error_rate) AS variance
    FROM entities WHERE total >= fewest_to_learn GROUP BY dimension
)
SELECT dimension, entity, total, errors, coalesce(mean, 0) AS prior_mean,
       if(variance >= 1e-12, greatest(mean * (1 - mean) / variance - 1, 0), 0) AS prior_weight,
       (errors + prior_mean * prior_weight) / (total + prior_weight) AS smoothed_rate
FROM entities LEFT JOIN priors USING (dimension)
WHERE dimension <> 'global'
