SELECT product_id AS product_key, product_name, brand, unit, product_link,
       min(scraped_at) AS first_seen_at, max(scraped_at) AS last_seen_at,
       count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price
FROM wide_facts
WHERE product_id IS NOT NULL
GROUP BY ALL
