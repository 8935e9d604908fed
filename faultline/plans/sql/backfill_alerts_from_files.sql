WITH decoded AS (
    SELECT unnest(regexp_split_to_array(file_text, '\r\n|\n|\r')) AS log_line FROM (SELECT DISTINCT file_text FROM log_files)
),
$fields,
requests AS (
    SELECT *, floor(epoch_us(line_time) / 1e7)::BIGINT AS batch_id
    FROM fields WHERE status IS NOT NULL AND line_time IS NOT NULL
),
$entities, $checks, $default_alerts
SELECT * FROM default_alerts
