SELECT *,
       (sign(new_price - old_price) * ((20000 * abs(new_price::BIGINT - old_price) // old_price + 1) // 2) * 0.01
       )::DECIMAL(14, 2) AS change_pct
FROM (
    SELECT id, product_id, scraped_at, lag(scraped_at) OVER scrapes AS previous_at,
           lag(sale_price) OVER scrapes AS old_price, sale_price AS new_price
    FROM observed
    WINDOW scrapes AS (PARTITION BY product_id ORDER BY scraped_at, id)
)
WHERE old_price <> new_price
