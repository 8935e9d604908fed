WITH $parsed,
links AS (
    SELECT regexp_extract(log_line, '" \d{3} [^\s\v]+ "([^"]*)"', 1) AS referrer, url,
           count(*) AS hits, count(DISTINCT ip) AS clients, max(record_time) AS last_hit
    FROM requests WHERE status IN (404, 410) AND url <> '' AND referrer NOT IN ('', '-')
    GROUP BY referrer, url
)
SELECT *, EXISTS (FROM requests WHERE requests.url = links.url AND NOT is_error AND record_time > last_hit) AS answered_since
FROM links
