WITH arrivals AS (SELECT DISTINCT record_partition, make_timestamp(epoch_us(record_time)) AS record_time FROM log_records)
SELECT record_partition, record_time AS silent_since,
       lead(record_time) OVER (PARTITION BY record_partition ORDER BY record_time) AS resumed_at
FROM arrivals
QUALIFY coalesce(resumed_at, max(record_time) OVER ()) > record_time + INTERVAL 300 SECOND
