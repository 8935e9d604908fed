WITH $parsed,
verdicts AS (
    SELECT ip, arg_max(abusive, (labeled_at, label_id)) AS abusive FROM client_labels WHERE abusive IN (0, 1) GROUP BY ip
),
judged AS (
    SELECT abusive, errors, total, unnest(range(101)) AS threshold_pct
    FROM entities JOIN verdicts ON entity = ip WHERE dimension = 'ip' AND total >= 5
)
SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (abusive = 1 AND 100 * errors > threshold_pct * total) AS true_positives,
       count(*) FILTER (abusive = 0 AND 100 * errors > threshold_pct * total) AS false_positives,
       count(*) FILTER (abusive = 1 AND 100 * errors <= threshold_pct * total) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM range(101) AS percents(threshold_pct) LEFT JOIN judged USING (threshold_pct)
GROUP BY threshold_pct
