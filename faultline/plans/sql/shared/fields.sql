-- The fields of each decoded line. White space is spelled out because \s leaves out the vertical tab here.
matched AS (
    SELECT *,
           regexp_extract(log_line, '^([^\s\v]+)', 1) AS ip,
           regexp_extract(log_line, '"(\w+)[\s\v]', 1) AS method,
           regexp_extract(log_line, '"(?:GET|POST|PUT|DELETE|PATCH)[\s\v]([^\s\v]+)', 1) AS url,
           try_cast(regexp_extract(log_line, '" (\d{3}) ', 1) AS INT) AS status,
           try_cast(regexp_extract(log_line, '" \d{3} (\d+)', 1) AS INT) AS size,
           regexp_extract(log_line, '\[([^\]]*)\]', 1) AS bracketed
    FROM decoded
),
fields AS (
    SELECT *, status >= 400 AS is_error,
           CASE WHEN regexp_full_match(bracketed, '\d\d/[A-Z][a-z][a-z]/\d{4}:([01]\d|2[0-3]):\d\d:\d\d [+-]\d{4}')
                THEN make_timestamp(epoch_us(try_strptime(bracketed, '%d/%b/%Y:%H:%M:%S %z')))
           END AS line_time
    FROM matched
)
