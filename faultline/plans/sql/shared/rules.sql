rules(dimension, alert_type, default_threshold, fewest, high_above, fewest_to_learn, threshold_floor) AS (
    VALUES ('global', 'GLOBAL_ERROR_RATE', 0.1::DOUBLE, 1, 0.3::DOUBLE, 100, 0.05::DOUBLE),
           ('ip', 'IP_ERROR_RATE', 0.3, 5, 0.5, 10, 0.2),
           ('url', 'URL_ERROR_RATE', 0.5, 3, 0.7, 5, 0.3)
)
