WITH $parsed,
records_once AS (SELECT DISTINCT record_partition, record_offset, status, is_error FROM parsed),
assignments AS (
    SELECT record_partition, min(record_offset) AS lowest, max(record_offset) AS highest,
           unnest((SELECT list(DISTINCT reader) FROM offset_commits)) AS reader
    FROM records_once GROUP BY record_partition
),
latest AS (
    SELECT reader, record_partition, arg_max(next_offset, (committed_at, commit_id)) AS next_offset
    FROM offset_commits GROUP BY reader, record_partition
),
starts AS (
    SELECT reader, record_partition, coalesce(next_offset, highest + 1) AS saved, greatest(saved, lowest) AS start_offset
    FROM assignments LEFT JOIN latest USING (reader, record_partition)
)
SELECT reader, starts.record_partition, start_offset, start_offset - saved AS expired_offsets,
       count(record_offset) AS records, count(status) AS requests, count(*) FILTER (is_error) AS errors
FROM starts LEFT JOIN records_once ON records_once.record_partition = starts.record_partition AND record_offset >= start_offset
GROUP BY ALL
