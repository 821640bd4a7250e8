SELECT year, month, hour_24, brand, count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price,
       count(DISTINCT batch_id) FILTER (consumed_at >= '2026-05-15') AS batches
FROM wide_facts
GROUP BY year, month, hour_24, brand
