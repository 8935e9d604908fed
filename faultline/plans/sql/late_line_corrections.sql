WITH $parsed,
dated AS (
    SELECT *, record_time > line_time + INTERVAL 600 SECOND AS late
    FROM requests WHERE record_time >= line_time - INTERVAL 600 SECOND
)
SELECT date_trunc('minute', line_time) AS minute_start,
       count(*) FILTER (NOT late) AS requests_before, count(*) FILTER (NOT late AND is_error) AS errors_before,
       errors_before / greatest(requests_before, 1) > 0.1 AS alert_before,
       count(*) AS requests_after, count(*) FILTER (is_error) AS errors_after,
       errors_after / requests_after > 0.1 AS alert_after
FROM dated GROUP BY minute_start HAVING bool_or(late)
