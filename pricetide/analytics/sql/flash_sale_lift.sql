SELECT hour(scraped_at)::INTEGER AS hour_24,
       strftime(scraped_at, '%H:%M') IN ('00:00', '09:00', '12:00', '21:00') AS is_flash_sale_frame,
       count(*) AS observations, count(*) FILTER (is_discounted) AS discounted,
       count(DISTINCT product_id) FILTER (is_discounted) AS discounted_products, avg(discount) AS mean_discount
FROM discounts
GROUP BY ALL
