WITH batches AS (
    SELECT batch_id FROM scrape_runs
    UNION SELECT batch_id FROM raw_price_events
    UNION SELECT batch_id FROM batch_control
),
reported AS (
    SELECT batch_id, CASE WHEN bool_and(messages_sent IS NOT NULL) THEN sum(messages_sent)::BIGINT END AS sent
    FROM (SELECT DISTINCT * FROM scrape_runs) GROUP BY batch_id
)
SELECT batch_id, sent, count(id) AS landed,
       count(DISTINCT (product_id, product_name, sale_price, scraped_at)) FILTER (id IS NOT NULL) AS landed_distinct,
       completed_at IS NOT NULL AS is_done, count(*) FILTER (consumed_at > completed_at) AS landed_after_done,
       coalesce(['short', 'complete', 'excess'][sign(landed_distinct - sent) + 2], 'unknown') AS verdict
FROM batches
LEFT JOIN reported USING (batch_id) LEFT JOIN done_batches USING (batch_id) LEFT JOIN raw_price_events USING (batch_id)
WHERE batch_id IS NOT NULL
GROUP BY batch_id, sent, completed_at
