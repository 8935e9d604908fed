WITH $parsed
SELECT record_partition, record_offset, log_line, ip, method, url, status, size, is_error FROM requests
