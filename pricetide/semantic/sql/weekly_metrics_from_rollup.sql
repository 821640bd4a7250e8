SELECT date_trunc('week', scraped_at)::TIMESTAMP AS period_start,
       count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price,
       count(DISTINCT product_id) AS products
FROM facts
GROUP BY ALL
