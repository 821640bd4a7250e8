SELECT product_id, count(*)::INTEGER AS days, min(date_day) AS first_day, max(date_day) AS last_day,
       avg(price) + regr_slope(price, x) * (min(x) - avg(x)) AS fitted_first,
       avg(price) + regr_slope(price, x) * (max(x) - avg(x)) AS fitted_last,
       ['falling', 'flat', 'rising'][sign(count(*) * sum(x * price) - sum(x) * sum(price)) + 2] AS direction
FROM (SELECT *, date_day - DATE '2024-01-01' AS x FROM daily_prices)
GROUP BY product_id
HAVING count(*) > 1
