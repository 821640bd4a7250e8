SELECT fact_id, date_key, time_key, product_id AS product_key, sale_price, pack_quantity, unit_price,
       is_lowest_in_month, scraped_at
FROM facts
