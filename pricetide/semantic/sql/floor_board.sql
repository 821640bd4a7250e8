SELECT product_name, count(*) AS snapshots,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price,
       CASE WHEN min(sale_price) IS NOT NULL THEN rank() OVER (ORDER BY min(sale_price) NULLS LAST) END AS floor_rank
FROM wide_facts
GROUP BY product_name
