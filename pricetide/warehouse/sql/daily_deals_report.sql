SELECT fact_id, product_name, brand, unit, product_link, date_day, day_name AS day_of_week, month,
       hour_24 AS hour_of_day, time_slot, sale_price, unit_price, is_lowest_in_month,
       if(sale_price > 0, (20000 * (sale_price::BIGINT - month_floor) // sale_price + 1) // 2 * 0.01, 0)::DECIMAL(14, 2)
           AS price_above_floor_pct,
       scraped_at
FROM wide_facts
