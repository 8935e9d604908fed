WITH $parsed,
sorted AS (
    SELECT dimension, count(*) AS entities, quantile_cont(error_rate, 0.99) AS p99_rate,
           list(error_rate ORDER BY error_rate) AS rates,
           count(*) * 0.99::DOUBLE AS expected_rank, 1.96 * sqrt(expected_rank * (1 - 0.99::DOUBLE)) AS margin
    FROM entities WHERE dimension <> 'global' AND total >= fewest_to_learn GROUP BY dimension
)
SELECT dimension, entities, p99_rate,
       rates[floor(expected_rank - margin)::BIGINT] AS p99_at_least,
       rates[ceil(expected_rank + margin)::BIGINT + 1] AS p99_at_most
FROM sorted
