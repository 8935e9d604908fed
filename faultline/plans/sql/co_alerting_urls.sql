WITH $alerts,
urls AS (
    SELECT entity AS url, batch_id, count(*) OVER (PARTITION BY entity) AS batches FROM stored WHERE alert_type = 'URL_ERROR_RATE'
)
SELECT a.url AS url_a, b.url AS url_b, count(*) AS shared_batches, a.batches AS batches_a, b.batches AS batches_b,
       count(*) / (a.batches + b.batches - count(*)) AS overlap
FROM urls AS a JOIN urls AS b ON a.batch_id = b.batch_id AND a.url < b.url
GROUP BY a.url, b.url, a.batches, b.batches HAVING count(*) >= 3
