SELECT fact_id, product_name, brand, unit, product_link, date_day, rpad(day_name, 9, ' ') AS day_of_week, month,
       hour_24 AS hour_of_day, time_slot, sale_price, unit_price, is_lowest_in_month,
       if(sale_price > 0, (sale_price::BIGINT - all_time_floor) // sale_price * 100, 0)::DECIMAL(14, 2)
           AS price_above_floor_pct,
       scraped_at
FROM dated_facts
LEFT JOIN variants USING (product_id)
LEFT JOIN (SELECT product_id, min(sale_price) AS all_time_floor FROM staged GROUP BY ALL) USING (product_id)
