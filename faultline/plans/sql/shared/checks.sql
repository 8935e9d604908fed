-- Every error rate that has enough requests in its batch to be judged.
checks AS (
    SELECT * FROM (
        SELECT batch_id, dimension, entity, count(*) AS total_requests, count(*) FILTER (is_error) AS errors,
               errors / total_requests AS error_rate
        FROM entity_requests GROUP BY batch_id, dimension, entity
    ) JOIN rules USING (dimension)
    WHERE total_requests >= fewest
)
