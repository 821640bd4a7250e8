SELECT id AS event_id, product_id, product_name, brand, unit, pack_quantity, product_link, sale_price, scraped_at,
       consumed_at
FROM staged
