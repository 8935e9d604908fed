-- Every log record with its fields, and the requests among them. Times are in UTC.
decoded AS (
    SELECT record_partition, record_offset, record_value, make_timestamp(epoch_us(record_time)) AS record_time,
           -- Invalid UTF-8 is cut into characters and broken starts of characters, which become U+FFFD.
           coalesce(try(decode(record_value)), array_to_string(list_transform(
               regexp_extract_all(hex(record_value),
                   '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
               lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS log_line
    FROM log_records
),
$fields,
parsed AS (
    SELECT *, floor(epoch_us(record_time) / 1e7)::BIGINT AS batch_id, record_time::DATE AS day,
           time_bucket(INTERVAL 30 MINUTE, record_time) AS period_start
    FROM fields
),
requests AS (SELECT * FROM parsed WHERE status IS NOT NULL),
distinct_requests AS (SELECT DISTINCT * FROM requests),
$entities
