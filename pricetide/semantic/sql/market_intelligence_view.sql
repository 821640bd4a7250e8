SELECT id AS event_id, sale_price, unit_price, pack_quantity, is_lowest_in_month, scraped_at, product_name, brand, unit,
       product_link, date_day, year, month, day_name, is_weekend, hour_24, time_slot, is_flash_sale_frame
FROM wide_facts
