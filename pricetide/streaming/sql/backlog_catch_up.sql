WITH deliveries AS (
    SELECT batch_id, product_id, product_name, sale_price, scraped_at, NULL AS msg_offset FROM raw_price_events
    UNION ALL
    SELECT batch_id, product_id, product_name, sale_price, scraped_at, msg_offset
    FROM judged_messages WHERE route = 'data' AND reason IS NULL
),
fates AS (
    SELECT batch_id,
           CASE WHEN msg_offset IS NULL THEN 'stored'
                WHEN row_number() OVER (PARTITION BY batch_id, product_id, product_name, sale_price, scraped_at
                                        ORDER BY msg_offset NULLS FIRST) = 1 THEN 'added'
                ELSE 'skipped' END AS fate
    FROM deliveries
    UNION ALL BY NAME SELECT batch_id, 'closed' AS fate FROM markers
    UNION ALL BY NAME SELECT batch_id, status FROM batch_control
)
SELECT batch_id, count(*) FILTER (fate = 'stored') AS rows_before, count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate = 'skipped') AS rows_skipped, if(bool_or(fate = 'closed'), 'DONE', max(status)) AS status
FROM fates
GROUP BY batch_id
