WITH $parsed,
arrivals AS (SELECT DISTINCT record_partition, record_offset, record_time, is_error FROM parsed),
hours AS (SELECT DISTINCT date_trunc('hour', record_time) + INTERVAL 1 HOUR AS checked_at FROM arrivals),
positions AS (
    SELECT reader, record_partition, checked_at, arg_max(next_offset, (committed_at, commit_id)) AS next_offset
    FROM offset_commits JOIN hours ON make_timestamp(epoch_us(committed_at)) < checked_at
    GROUP BY ALL
)
SELECT positions.*, count(record_offset) AS unread_records, count(*) FILTER (is_error) AS unread_errors,
       min(record_time) AS oldest_unread_at
FROM positions LEFT JOIN arrivals
    ON arrivals.record_partition = positions.record_partition AND record_offset >= next_offset AND record_time < checked_at
GROUP BY ALL
