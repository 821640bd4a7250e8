SELECT platform_name, count(id) AS snapshots, count(DISTINCT product_id) AS products,
       min(unit_price) AS min_unit_price, avg(unit_price) AS average_unit_price
FROM snapshots FULL JOIN marketplaces USING (host)
GROUP BY ALL
