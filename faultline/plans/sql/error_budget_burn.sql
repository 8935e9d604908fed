WITH $parsed,
$routes,
slots AS (
    SELECT route, time_bucket(INTERVAL 5 MINUTE, record_time) + INTERVAL 5 MINUTE AS window_end,
           count(*) AS total, count(*) FILTER (status >= 500) AS failed
    FROM requests JOIN routes ON url = entity GROUP BY ALL
)
SELECT recent.route, recent.window_end, sum(earlier.total)::BIGINT AS requests, sum(earlier.failed)::BIGINT AS server_errors,
       server_errors / requests / 0.01::DOUBLE AS burn_rate,
       any_value(recent.failed / recent.total) / 0.01::DOUBLE AS recent_burn_rate
FROM slots AS recent JOIN slots AS earlier
  ON earlier.route = recent.route
 AND earlier.window_end > recent.window_end - INTERVAL 1 HOUR AND earlier.window_end <= recent.window_end
GROUP BY recent.route, recent.window_end
HAVING requests >= 20 AND burn_rate > 14.4::DOUBLE AND recent_burn_rate > 14.4::DOUBLE
