SELECT d.product_id, d.date_day, d.price, e.price AS best_later_price,
       (e.date_day - d.date_day)::INTEGER AS days_to_wait,
       CASE WHEN e.price IS NOT NULL THEN greatest(d.price - e.price, 0) END AS saving
FROM daily_prices d
LEFT JOIN daily_prices e ON e.product_id = d.product_id AND e.date_day BETWEEN d.date_day + 1 AND d.date_day + 7
QUALIFY row_number() OVER (PARTITION BY d.product_id, d.date_day ORDER BY e.price, e.date_day) = 1
