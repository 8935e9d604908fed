WITH $parsed,
scopes AS (SELECT 0 AS scope),
history AS (SELECT *, 0 AS scope FROM entity_requests),
$calibrated,
observed AS (
    SELECT *, round_even(error_rate * 1000, 0) / 1000 AS rounded,
           errors > 0 AND row_number() OVER (PARTITION BY dimension ORDER BY error_rate DESC, entity) <= 5 AS listed
    FROM entities WHERE total >= fewest_to_learn
),
site AS (SELECT count(*) AS records, count(status) AS total, count(*) FILTER (is_error) AS errors FROM parsed),
details AS (
    SELECT true AS enough,
           count(*) FILTER (dimension = 'ip') AS ips_analyzed,
           count(*) FILTER (dimension = 'url') AS urls_analyzed,
           coalesce(list({ip: entity, error_rate: rounded, total_requests: total} ORDER BY error_rate DESC, entity)
                    FILTER (listed AND dimension = 'ip'), []) AS top_error_ips,
           coalesce(list({url: entity, error_rate: rounded, total_requests: total} ORDER BY error_rate DESC, entity)
                    FILTER (listed AND dimension = 'url'), []) AS top_error_urls
    FROM observed
)
SELECT (SELECT saved_threshold FROM calibrated WHERE dimension = 'global') AS global_threshold,
       (SELECT saved_threshold FROM calibrated WHERE dimension = 'ip') AS ip_threshold,
       (SELECT saved_threshold FROM calibrated WHERE dimension = 'url') AS url_threshold,
       CASE WHEN enough THEN 'percentile_99' WHEN records > 0 THEN 'insufficient_data' ELSE 'default_values' END AS method,
       total AS total_logs_analyzed,
       if(enough, errors, NULL) AS total_errors,
       if(enough, round_even(errors / total * 10000, 0) / 10000, NULL) AS global_error_rate,
       if(enough, 30, NULL) AS analysis_period_minutes,
       ips_analyzed, urls_analyzed, top_error_ips, top_error_urls
FROM site LEFT JOIN details ON enough = (total >= 100)
