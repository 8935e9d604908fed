WITH arrivals AS (
    SELECT DISTINCT record_partition, record_offset, make_timestamp(epoch_us(record_time)) AS record_time FROM log_records
)
SELECT record_partition, lag(record_offset) OVER offsets + 1 AS first_missing, record_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(record_time) OVER offsets AS time_before, record_time AS time_after
FROM arrivals
WINDOW offsets AS (PARTITION BY record_partition ORDER BY record_offset)
QUALIFY missing > 0
