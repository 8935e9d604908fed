WITH $parsed,
minutes AS (
    SELECT date_trunc('minute', record_time) AS minute_start, count(*) AS total,
           count(*) FILTER (is_error) / count(*) AS error_rate
    FROM requests GROUP BY minute_start
)
SELECT *, count(*) OVER baseline::INT AS baseline_minutes,
       if(baseline_minutes >= 10, avg(error_rate) OVER baseline, NULL) AS baseline_mean,
       if(baseline_minutes >= 10, stddev_pop(error_rate) OVER baseline, NULL) AS baseline_sd,
       coalesce(error_rate > baseline_mean + 3 * baseline_sd + 1e-9, false) AS spike
FROM minutes
WINDOW baseline AS (ORDER BY minute_start RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
