-- Every version of the threshold file, and the thresholds of the usable ones by dimension.
documents AS (
    SELECT version_id, make_timestamp(epoch_us(saved_at)) AS saved_at, if(json_valid(body), body, NULL)::JSON AS document,
           CASE WHEN body IS NULL THEN 'default'
                WHEN json_type(document, '/global') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(document, '/ip') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(document, '/url') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'loaded'
                ELSE 'invalid' END AS state
    FROM threshold_files
),
versions AS (
    SELECT version_id, saved_at, dimension, alert_type,
           if(state = 'default', default_threshold, try_cast(document ->> dimension AS DOUBLE)) AS threshold
    FROM (SELECT *, unnest(['global', 'ip', 'url']) AS dimension FROM documents WHERE state <> 'invalid')
    JOIN rules USING (dimension)
)
