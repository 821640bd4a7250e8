WITH loaded AS (
    SELECT *, if(consumed_at < '2026-05-15', 1, 2) AS load_number
    FROM staged
    WHERE consumed_at < '2026-05-15'
       OR scraped_at > (SELECT max(scraped_at) FROM staged WHERE consumed_at < '2026-05-15')
)
SELECT id, product_id, scrape_month AS month, load_number, sale_price,
       min(sale_price) OVER (PARTITION BY product_id, scrape_month) AS real_min_price
FROM loaded
WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL
QUALIFY sale_price = min(sale_price) OVER (PARTITION BY product_id, scrape_month, load_number)
    AND sale_price > real_min_price
