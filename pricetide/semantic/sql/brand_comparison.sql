SELECT brand, count(DISTINCT product_id) AS products, count(*) AS snapshots,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price
FROM wide_facts
WHERE brand IN ('Zuvabi', 'Kelumo', 'Mầm Lụa')
GROUP BY ALL
