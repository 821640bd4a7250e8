SELECT product_id AS product_key, scrape_day AS date_day, count(*) AS snapshots,
       count(*) FILTER (is_lowest_in_month) AS deals_count, count(sale_price) AS priced,
       sum(sale_price)::BIGINT AS sale_price_sum, min(sale_price) AS min_sale_price,
       count(unit_price) AS unit_priced, sum(unit_price)::DECIMAL(22, 2) AS unit_price_sum
FROM facts
GROUP BY ALL
