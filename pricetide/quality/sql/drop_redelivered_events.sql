SELECT first(id ORDER BY consumed_at, id) AS id, batch_id, product_id, product_name, sale_price, scraped_at,
       min(consumed_at) AS consumed_at, count(*) AS copies, max(consumed_at) AS last_consumed_at
FROM raw_price_events
GROUP BY batch_id, product_id, product_name, sale_price, scraped_at
