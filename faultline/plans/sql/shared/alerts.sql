-- Every distinct record of the alert topic with its outcome, and the stored alerts among them.
alert_documents AS (
    SELECT DISTINCT record_partition, record_offset, try(decode(record_value)) AS text,
           if(json_valid(text), text, NULL)::JSON AS alert
    FROM alert_records
),
alert_fields AS (
    SELECT record_partition, record_offset,
           CASE WHEN regexp_full_match(alert ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(alert ->> 'timestamp' AS TIMESTAMP) END AS alert_time,
           CASE WHEN json_type(alert, '/batch_id') LIKE '%INT' THEN try_cast(alert ->> 'batch_id' AS BIGINT) END AS batch_id,
           alert ->> 'type' AS alert_type,
           CASE WHEN alert_type = 'GLOBAL_ERROR_RATE' THEN ''
                WHEN alert_type = 'IP_ERROR_RATE' AND json_type(alert, '/ip') = 'VARCHAR' THEN alert ->> 'ip'
                WHEN alert_type = 'URL_ERROR_RATE' AND json_type(alert, '/url') = 'VARCHAR' THEN alert ->> 'url'
           END AS entity,
           alert ->> 'severity' AS severity,
           CASE WHEN json_type(alert, '/value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(alert ->> 'value' AS DOUBLE) END AS error_rate,
           CASE WHEN json_type(alert, '/threshold') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(alert ->> 'threshold' AS DOUBLE) END AS threshold,
           CASE WHEN json_type(alert, '/total_requests') LIKE '%INT'
                THEN try_cast(alert ->> 'total_requests' AS BIGINT) END AS total_requests
    FROM alert_documents
),
valid_alerts AS (
    SELECT *, if(row_number() OVER sendings = 1, 'stored', 'retry') AS outcome
    FROM alert_fields
    WHERE alert_time IS NOT NULL AND batch_id IS NOT NULL AND entity IS NOT NULL
      AND severity IN ('HIGH', 'MEDIUM') AND error_rate IS NOT NULL AND threshold IS NOT NULL
    WINDOW sendings AS (PARTITION BY batch_id, alert_type, entity ORDER BY alert_time, record_partition, record_offset)
),
stored AS (SELECT * FROM valid_alerts WHERE outcome = 'stored')
