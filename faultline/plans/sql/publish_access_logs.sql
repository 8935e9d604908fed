WITH rendered AS (
    SELECT DISTINCT request_id,
           ip || ' - - [' || strftime(make_timestamp(epoch_us(served_at)), '%d/%b/%Y:%H:%M:%S') || ' +0000] "'
           || http_method || ' ' || url || ' HTTP/1.1" ' || status_code || ' ' || coalesce(size_bytes::VARCHAR, '-')
           || ' "-" "' || coalesce(user_agent, 'Mozilla/5.0') || '"' AS line
    FROM served_requests
)
SELECT request_id, coalesce(NOT regexp_matches(line, '[\r\n]'), false) AS published, if(published, line, NULL) AS log_line
FROM rendered
