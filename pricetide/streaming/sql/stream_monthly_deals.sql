SELECT product_id, scrape_month AS month, count(*) AS facts, min(sale_price) AS min_sale_price,
       count(*) FILTER (sale_price = final_floor) AS deals_count,
       count(*) FILTER (is_starting AND sale_price = starting_floor AND sale_price > final_floor) AS revoked
FROM (
    SELECT *, min(sale_price) OVER months AS final_floor,
           min(sale_price) FILTER (is_starting) OVER months AS starting_floor
    FROM (
        SELECT product_id, scrape_month, sale_price, true AS is_starting FROM staged
        WHERE product_id IS NOT NULL AND sale_price IS NOT NULL AND scraped_at IS NOT NULL
        UNION ALL
        SELECT product_id, scrape_month, sale_price, false FROM streamed_prices
    )
    WINDOW months AS (PARTITION BY product_id, scrape_month)
)
GROUP BY ALL
