WITH $alerts,
$incidents,
timed AS (
    SELECT *, 10 * (last_batch_id - first_batch_id + 1) AS seconds,
           10 * (first_batch_id - 1 - lag(last_batch_id) OVER in_order) AS calm_before
    FROM incidents WINDOW in_order AS (PARTITION BY alert_type, entity ORDER BY first_batch_id)
)
SELECT alert_type, entity, count(*) AS incidents, sum(seconds)::BIGINT AS seconds_in_incidents,
       max(seconds) AS longest_seconds, avg(seconds) AS mean_seconds_to_recover, avg(calm_before) AS mean_seconds_between
FROM timed GROUP BY alert_type, entity
