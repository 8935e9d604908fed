WITH $parsed
SELECT split_part(regexp_extract(log_line, '" "([^"]*)"[\s\v]*\z', 1), ' ', 1) AS product,
       count(DISTINCT ip) AS clients, count(*) AS total,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status >= 500) AS server_errors,
       (client_errors + server_errors) / total AS error_rate
FROM requests GROUP BY product
