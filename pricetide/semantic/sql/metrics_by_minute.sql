SELECT minutes.*, count(id) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price
FROM minutes LEFT JOIN facts ON facts.time_key = minutes.time_key
GROUP BY ALL
