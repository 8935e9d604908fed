WITH $parsed,
lags AS (
    SELECT date_trunc('hour', record_time) AS hour_start,
           date_diff('second', line_time, date_trunc('second', record_time)) AS seconds
    FROM requests WHERE line_time IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY seconds) AS at_or_below,
           count(*) OVER (PARTITION BY hour_start) AS in_hour
    FROM lags
)
SELECT hour_start, count(*) AS requests, count(*) FILTER (seconds < 0) AS ahead, count(*) FILTER (seconds > 600) AS late,
       min(seconds) FILTER (100 * at_or_below >= 50 * in_hour) AS lag_p50,
       min(seconds) FILTER (100 * at_or_below >= 99 * in_hour) AS lag_p99,
       max(seconds) AS lag_max
FROM ranked GROUP BY hour_start
