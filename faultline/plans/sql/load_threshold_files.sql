WITH $rules, $versions
SELECT version_id, state,
       max(threshold) FILTER (dimension = 'global') AS global_threshold,
       max(threshold) FILTER (dimension = 'ip') AS ip_threshold,
       max(threshold) FILTER (dimension = 'url') AS url_threshold,
       CASE WHEN state = 'loaded' AND json_type(document, '/metadata/method') = 'VARCHAR'
            THEN document ->> '/metadata/method' END AS method,
       CASE WHEN state = 'loaded' AND json_type(document, '/metadata/total_logs_analyzed') LIKE '%INT'
            THEN try_cast(document ->> '/metadata/total_logs_analyzed' AS BIGINT) END AS total_logs_analyzed
FROM documents LEFT JOIN versions USING (version_id)
GROUP BY version_id, state, document
