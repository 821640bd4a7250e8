SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY hit_days DESC, observed_days, hour_24))::INTEGER AS place,
       hour_24, hit_days, observed_days
FROM (
    SELECT product_id, hour(scraped_at)::INTEGER AS hour_24, count(DISTINCT scrape_day) FILTER (is_hit) AS hit_days,
           count(DISTINCT scrape_day) AS observed_days
    FROM (SELECT *, sale_price = min(sale_price) OVER (PARTITION BY product_id, scrape_month) AS is_hit FROM observed)
    GROUP BY ALL
)
WHERE hit_days > 0
QUALIFY place <= 3
