SELECT fact_id, product_id AS product_key, sale_price, scraped_at, is_lowest_in_month,
       CASE WHEN consumed_at >= '2026-05-15' THEN 'inserted'
            WHEN sale_price = earlier_floor AND NOT is_lowest_in_month THEN 'reflagged'
            ELSE 'kept' END AS change
FROM (
    SELECT *,
           min(sale_price) FILTER (consumed_at < '2026-05-15') OVER (PARTITION BY product_id, scrape_month)
               AS earlier_floor
    FROM facts
)
