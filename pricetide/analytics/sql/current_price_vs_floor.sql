SELECT product_id, product_name, sale_price AS last_price, scraped_at AS last_seen_at,
       min(sale_price) OVER (PARTITION BY product_id, scrape_month) AS month_floor,
       min(sale_price) OVER (PARTITION BY product_id) AS all_time_floor,
       first(scraped_at) OVER (PARTITION BY product_id ORDER BY sale_price, scraped_at DESC) AS floor_last_seen_at,
       ((20000 * (sale_price::BIGINT - month_floor) // sale_price + 1) // 2 * 0.01)::DECIMAL(12, 2) AS above_floor_pct
FROM observed
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, id DESC) = 1
