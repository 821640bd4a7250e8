SELECT fact_id, product_id AS product_key, sale_price, scraped_at,
       CASE WHEN consumed_at < '2026-05-15' THEN brand END AS brand,
       CASE WHEN consumed_at >= '2026-05-15' THEN batch_id END AS batch_id
FROM snapshots
