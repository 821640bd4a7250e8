SELECT msg_offset, product_id, scraped_at, sale_price,
       min(sale_price) OVER (PARTITION BY product_id, scrape_month ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_floor
FROM streamed_prices
WHERE product_id <> '' AND sale_price > 0
QUALIFY sale_price < previous_floor
